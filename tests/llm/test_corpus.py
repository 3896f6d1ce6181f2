"""Corpus operators against brute force, other libraries and round trips, on small made-up rows."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from threadlens.llm import bpe, exact_dedup, line_quality, packing, page_text, repeated_passages, simhash, token_counts, token_store, toxicity
from threadlens.llm.jobs import tokenizer_file
from threadlens.llm.texts import cut_texts, load_tokenizer

WORDS = "the river runs past old stone mills where nobody has worked since summer and birds nest under broken roofs".split()


def made_up_texts() -> list[str | None]:
    """Plain, empty, null, repeated, very long and oddly spaced texts, all invented."""
    draw = random.Random(3)
    line = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    passage = line(60)
    odd = ["", None, " ", "\n\n", "a", "Straße  ΣΑΣ\n\n 漢字 😀", "x <|endoftext|> y", "tab\tand space ▁ mark", "é é", "12,5 don't"]
    return [*odd, line(30), line(30).upper(), passage, "Before. " + passage + " after", line(5000), line(40) + passage, *[line(25)] * 3, "ABC", "abc"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that results use as well.
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int, kept string").repartition(3)


def rows(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_token_counts_equal_the_library(docs, texts):
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    found = rows(token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")))
    assert {i: r.n_tokens for i, r in found.items()} == {i: len(pieces.encode(t or "")) for i, t in enumerate(texts)}
    assert all(r.n_bytes == len((texts[i] or "").encode()) for i, r in found.items())


def test_encoding_and_stored_ids_equal_the_library(spark, docs, texts, tmp_dir):
    text = tokenizer_file("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(text)
    encoded = rows(bpe.encode_and_decode(docs, text))
    path = os.path.join(tmp_dir, "tokens")
    token_store.write_tokens(docs, path, text)
    stored, start = rows(token_store.read_documents(spark, path)), 0
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert encoded[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert encoded[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
        assert (stored[i].start, stored[i].n_tokens, stored[i].ids_crc32) == (start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4").tobytes()))
        start += len(ids) + 1


def test_pair_grammar_decodes_any_range():
    ids = np.array(random.Random(5).choices(range(40), k=30_000), np.uint32)
    symbols, rules = token_store.compress(ids, 40)
    shard = token_store.Shard(symbols.tobytes(), rules.tobytes(), token_store.expansion_lengths(rules, 40).tobytes(), 40)
    assert len(symbols) < len(ids) / 1.5
    assert all((shard.read(a, b) == ids[a:b]).all() for a, b in [(0, 30_000), (17, 18), (29_000, 30_000), (5, 5)])


def test_packing_is_gapless_and_complete(docs, texts):
    text = tokenizer_file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(text)
    found = packing.pack(docs, text, most=128).collect()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for r in found:
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
    assert sum(r.length for r in found) == sum(map(len, ids.values()))
    filled: Counter = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 128


def test_exact_duplicates(docs, texts):
    found = rows(exact_dedup.group_by_text(docs))
    same = [(t or "").lower() if (t or "").isascii() else t for t in texts]
    for i, t in enumerate(same):
        group = [j for j, u in enumerate(same) if u == t]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(group), len(group), i == max(group))


def test_digests_that_agree_in_a_word_get_slots_of_their_own():
    # Both words leave the same remainder by 2147483629.
    words, others = np.array([5, 5 + 2147483629]), np.array([7, 8])
    # A pilot that parts them must be among the first; a search without one would not end.
    slots = exact_dedup.slots_of(words[None, :], others[None, :], np.arange(64)[:, None], 2)
    assert (slots[:, 0] != slots[:, 1]).any()
    pilots = exact_dedup.find_pilots(words, others, np.zeros(2, np.int64), 1)
    assert sorted(exact_dedup.slots_of(words, others, pilots[0], 2)) == [0, 1]


def test_every_close_pair_of_fingerprints_meets():
    masks, draw = simhash.covering_masks(2), random.Random(1)
    for _ in range(2000):
        change = 1 << draw.randrange(64) | 1 << draw.randrange(64)
        assert any(not change & m for m in masks)


def test_many_and_few_fingerprints_give_the_same_links():
    draw = np.random.default_rng(4)
    prints = np.unique(draw.integers(0, 1 << 14, 700, dtype=np.uint64))
    a, b = simhash.close_pairs(prints, (1 << 14) - 1, 2)
    near = np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2, 1)
    assert {frozenset(x) for x in zip(a.tolist(), b.tolist())} == {frozenset(x) for x in zip(*(i.tolist() for i in np.nonzero(near)))}


def test_near_duplicates_group_texts_without_words(docs):
    found = rows(simhash.near_duplicates(docs))
    assert {found[i].component_id for i in (0, 1, 2, 3)} == {0}
    assert found[0].fingerprint == "0" * 16
    assert found[16].component_id == found[18].component_id == 16


def assert_repeats_removed(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    found = rows(repeated_passages.remove_repeated(docs))
    for i, d in enumerate(data):
        hit = bytearray(len(d))
        for k in range(len(d) - 199):
            if seen[d[k : k + 200]] > 1:
                hit[k : k + 200] = b"\1" * 200
        assert bytes(found[i].kept) == bytes(b for b, h in zip(d, hit) if not h)
        assert found[i].n_removed == sum(hit)


def test_repeated_passages_equal_brute_force(docs, texts):
    assert_repeats_removed(docs, texts)


def test_a_line_in_many_surroundings_is_not_compared_in_one_task(spark, monkeypatch):
    draw, compared = random.Random(9), []
    around = lambda: " ".join(draw.choice(WORDS) + str(draw.randrange(999)) for _ in range(30))
    line = around()[:170]
    texts = [around() + line + around() for _ in range(80)]
    # Some share a little more than the line, to the left or to the right.
    texts += [t[-250:] + line + around() for t in [around()] * 3] + [around() + line + t[:90] for t in [around()] * 3]
    compare = repeated_passages.compare_pieces
    monkeypatch.setattr(repeated_passages, "TOGETHER", 50)
    monkeypatch.setattr(repeated_passages, "compare_pieces", lambda pieces, *sizes: compared.append(pieces) or compare(pieces, *sizes))
    assert_repeats_removed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)
    assert all(r["count"] <= 50 for r in compared[0].groupBy("gram").count().collect())


def test_article_text_of_a_page(spark):
    # Made-up pages: one with an article, two of a host without any landmark.
    page = "<nav>Menu</nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Four<aside>Ad</aside><div class='comments'>Me too</div></article><footer>End</footer>"
    plain = "<body><p>All rights reserved by us</p><p>{}</p></body>"
    pages = spark.createDataFrame(
        [(1, "http://a.example/1", page), (2, "http://b.example/1", plain.format("Unique words stand here")), (3, "http://b.example/2", plain.format("Other text is there")), (4, None, None)],
        "page_id long, url string, html string",
    )
    found = {r.page_id: r.text for r in page_text.extract(pages).collect()}
    assert found == {1: "A & B\n\nOne two three\n\nFour", 2: "Unique words stand here", 3: "Other text is there", 4: ""}


def test_wrappers_named_like_furniture_keep_the_article():
    # Made-up pages.
    text = "<h1>Title</h1><p>The whole story stands here.</p>"
    found = lambda page: [t for zone, t in page_text.blocks_of(page) if zone != page_text.CHROME]
    for wrapper in ('div class="content-sidebar-wrap"', 'div class="page has-sidebar"', 'div id="comments-open"', 'form action="/"', 'div class="menu-on"><form'):
        for part in ("article", "main", "div"):
            page = f"<body><{wrapper}><nav>Home</nav><{part}>{text}</{part}><div class='share-box'>Share</div></body>"
            assert found(page)[:2] == ["Title", "The whole story stands here."]
            assert "Home" not in found(page)
        assert found(f"<main><{wrapper}><article>{text}</article></main>") == found(f"<article><{wrapper}>{text}</article>") == ["Title", "The whole story stands here."]
    for section in ("nav", "footer", "aside", 'div class="comment-list"', 'div id="comments"', 'div role="complementary"', 'div class="related-posts"'):
        assert found(f"<p>Short</p><{section}><article>{text}</article>") == ["Short"]
    assert found(f"<article><p>One</p>{text}<div class='promo'><article>Teaser</article></div></article>") == ["One", "Title", "The whole story stands here."]


def test_hosts_lose_shared_blocks_and_long_runs_only(spark):
    # Made-up pages of plain div elements; the first article stands under two addresses.
    draw = random.Random(6)
    stories = [" ".join(draw.choice(WORDS) + str(draw.randrange(99)) for _ in range(40)) + f" as the mayor said on day {i}" for i in range(8)]
    notice = "all prices on this site include tax and delivery and may change at any time without any notice to customers or to partners"
    page = "<div>Home</div><div>About us</div><div>{}</div><div>Read more</div><div>{} page {}</div>"
    made = [(i, f"http://a.example/{i}", page.format(s, notice, i)) for i, s in enumerate([*stories, stories[0]])]
    # A host that has one article only, twice.
    made += [(i, f"http://b.example/{i}", f"<div>{stories[1]}</div>") for i in (20, 21)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{s}\n\n{i}" for i, s in enumerate([*stories, stories[0]])} | {20: stories[1], 21: stories[1]}


def test_runs_stand_in_the_order_of_their_suffixes():
    # Made-up streams of few different words, one of them twice and one empty.
    draw = random.Random(4)
    streams = [draw.choices("abc", k=n) for n in (60, 0, 2, 90)]
    streams.append(streams[0])
    order = {w: i for i, w in enumerate(dict.fromkeys(w for s in streams for w in s))}
    suffixes = sorted(([order[w] for w in s[i:]] + [len(order) + n], n, i) for n, s in enumerate(streams) for i in range(len(s)))
    stream, at, run = page_text.runs_of(streams, 3)
    assert list(zip(stream.tolist(), at.tolist())) == [(n, i) for words, n, i in suffixes if len(words) > 3]
    begins = [tuple(streams[n][i : i + 3]) for n, i in zip(stream, at)]
    assert run.tolist() == [list(dict.fromkeys(begins)).index(b) for b in begins]


def test_large_hosts_are_searched_in_parts(spark, monkeypatch):
    # Made-up pages: a long notice and a menu entry on all of them, a part for every few pages.
    draw = random.Random(7)
    stories = [" ".join(f"{draw.choice(WORDS)}{draw.randrange(999)}" for _ in range(60)) for _ in range(30)]
    notice = " ".join(f"notice{i}" for i in range(25))
    pages = spark.createDataFrame([(i, "http://a.example/", f"<div>Home</div><div>{s} {notice}</div>") for i, s in enumerate(stories)], "page_id long, url string, html string")
    monkeypatch.setattr(page_text, "PART_WORDS", 300)
    assert {r.page_id: r.text for r in page_text.extract(pages).collect()} == dict(enumerate(stories))


def test_labels_teach_toxic_sentences_and_boilerplate_lines(spark):
    draw, made = random.Random(8), []
    for i in range(240):
        lines = [" ".join(draw.choice(WORDS) for _ in range(12)) + "." for _ in range(6)]
        bad, toxic = i % 4 == 0, i % 5 == 0
        if bad:
            lines = [" | ".join(x.split()) for x in lines]
        if toxic:
            lines[3] = "you blockhead go away."
        made.append((i, "\n".join(lines), int(not bad), int(toxic)))
    labelled = spark.createDataFrame(made, "doc_id long, text string, quality int, toxic int")
    docs, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "quality", "toxic")
    scored = rows(toxicity.score(docs, toxicity.train(docs, labels.where("doc_id < 160"))))
    judged = rows(line_quality.judge(docs, line_quality.train(docs, labels.where("doc_id < 160"))))
    assert all(scored[i].predicted == toxic for i, _, _, toxic in made)
    assert all("blockhead" in text[s.start : s.stop] for i, text, _, _ in made for s in scored[i].offending)
    assert all(judged[i].kept == bool(good) for i, _, good, _ in made)


def test_boilerplate_far_down_teaches_the_field(spark):
    # Made-up documents: the bad ones end in a long list of links.
    draw = random.Random(2)
    prose = lambda n: [" ".join(draw.choice(WORDS) for _ in range(12)).capitalize() + "." for _ in range(n)]
    links = lambda n: [" | ".join(draw.sample(WORDS, 6)) for _ in range(n)]
    made = [(i, "\n".join(prose(62) + (links(120) if i % 2 else [])), 1 - i % 2) for i in range(60)]
    made += [(100, "\n".join(links(20)), None), (101, "\n".join(prose(20)), None)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int")
    judged = rows(line_quality.judge(table.where("doc_id >= 100"), line_quality.train(table.select("doc_id", "text"), table.select("doc_id", "quality"))))
    assert (judged[100].kept, judged[101].kept) == (False, True)


def test_neutral_words_are_counted_in_all_clean_documents(spark, monkeypatch):
    # Made-up documents: "zebra" is in one toxic one of 16, and in as large a share of the clean ones.
    made = [(i, f"{'blockhead' if i < 16 else 'friend'} number{i} {'zebra' if i % 16 == 0 else 'horse'}.", int(i < 16)) for i in range(400)]
    table, names = spark.createDataFrame(made, "doc_id long, text string, toxic int"), []
    monkeypatch.setattr(toxicity, "FEWEST_DOCS", 1)
    monkeypatch.setattr(toxicity, "fit", lambda labels, sentences, bags, chosen: names.extend(chosen))
    toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert "blockhead$" in names and "zebra$" not in names


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert exact_dedup.group_by_text(none).count() == simhash.near_duplicates(none).count() == 0
    assert packing.pack(none, tokenizer_file("byte_bpe_50k.json").decode()).count() == repeated_passages.remove_repeated(none).count() == 0


def test_ids_equal_the_library_on_odd_characters():
    """Every character next to letters, and random mixes of spaces, marks and special strings, made up for the test."""
    word, byte = (tokenizer_file(n).decode() for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    rng = random.Random(1)
    some = [*" \n \xa0\t\r\x0b\x85　ab1'sİΣς.,<|>éΰЁё日", "<|endoftext|>", "'s", "  ", "İ͓", "՘c", "ǅ", "²"]
    texts = [f"x{chr(c)} {chr(c)}Ab{chr(c)}{chr(c)}c" for c in [*range(0x3400), *range(0xE000, 0x1FFFF)]]
    texts += ["".join(rng.choices(some, k=rng.randrange(1, 14))) for _ in range(20_000)]
    rules = bpe.WordEndBpe(word)
    encoders = [(word, token_store.word_encoder(word)), (word, lambda ts: [np.array(rules.encode(t), "<u4").tobytes() for t in ts]), (byte, packing.ByteLevelIds(byte))]
    for file, encode in encoders:
        want = [np.array(e.ids, "<u4").tobytes() for e in load_tokenizer(file).encode_batch_fast(texts, add_special_tokens=False)]
        assert [t for t, a, b in zip(texts, encode(texts), want) if a != b] == []


def test_page_tags_that_close_themselves_or_have_open_quotes():
    """Broken pages, made up for the test, keep their text, leave no markup and are read in one go."""
    import time

    def texts(page):
        return [text for _, text in page_text.blocks_of(page)]

    assert texts('<p>one <svg/> two</p><object data="x"/><p>three</p>') == ["one two", "three"]
    assert texts("<a href=\"x>link</a> rest <b class='y>bold</b>") == ["link rest bold"]
    assert texts('<p title="a > b">t</p><p data-h="<b>x</b>">u</p>') == ["t", "u"]
    assert texts('<script src="a>var x</script>after <p>a < b and 3<4') == ["after", "a < b and 3<4"]
    for part in ('<a href="x>t ', '<a ">" ', "<![CDATA[", "<!", "<a", '<script "'):
        start = time.process_time()
        page_text.blocks_of(part * (1_000_000 // len(part)))
        assert time.process_time() - start < 5, part


def test_a_word_is_encoded_once_whatever_mark_follows_it():
    encode = packing.ByteLevelIds(tokenizer_file("byte_bpe_50k.json").decode())
    encode(["a mill", "a mill, a mill.", "the mill!\nnext"])
    assert len([piece for piece in encode.table if "mill" in str(piece)]) == 1


def test_pieces_make_up_their_texts():
    texts = ["", "one  two, été!\nthree\n\n four\n", "\n", "", " two"]
    pieces, edges = cut_texts(texts)
    found = [b.decode() for b in pieces.to_pylist()]
    assert ["".join(found[a:b]) for a, b in zip(edges, edges[1:])] == texts
    assert found == ["one", "  two", ",", " été", "!", "\n", "three\n\n", " four\n", "\n", " two"]
