"""Source divergences against a plain calculation over all terms."""

import random
import re
from collections import Counter, defaultdict

from threadlens.llm import source_divergence


def plain(rows, least, top):
    term = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        counts[lang or "", source or ""].update(term.findall(lower))
        documents[lang or ""].update(set(term.findall(lower)))
    out = set()
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        every = sum(groups.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        q = shares(every)
        for s, c in groups.items():
            p = shares(c)
            pairs = [(-sum(apart(p[t], o[t]) for t in kept), x) for x, o in ((x, shares(d)) for x, d in groups.items() if x != s)]
            terms = [(-apart(p[t], q[t]), t) for t in kept if c[t] and p[t] > q[t]]
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values, key=lambda v: (v[0], v[1].encode()))[:most]
                out |= {(lang, s, part, x, -v, i + 1) for i, (v, x) in enumerate(ranked)}
    return out


def rows_of(spark, rows, **more):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, source string, text string, term string")
    got = [tuple(r) for r in source_divergence.divergences(docs, **more).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_matches_plain_calculation(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["The", "the", "naïve", "Éa", "éa", "x", "snow", "it's", "a1b", " ", "\xa0q", "Ωmega", "日本"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)]
    rows = [
        (rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "é", None]), " ".join(rng.choices(vocabulary, k=rng.randrange(40))))
        for _ in range(400)
    ]
    # A language without kept terms, one with a single source, a repeated row, a null and a long text.
    rows += [("xx", "a", "rare"), ("xx", "b", None), ("one", "a", "alone"), rows[0], rows[0], ("en", "a", "long " * 300_000)]
    want = plain(rows, 5, 4)
    assert rows_of(spark, rows, least=5, top=4) == want
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 7)
    assert rows_of(spark, rows, least=5, top=4) == want


def test_no_rows(spark):
    assert rows_of(spark, []) == set()
