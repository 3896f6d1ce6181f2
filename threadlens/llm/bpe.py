"""Byte-pair encoding and decoding of whole texts with word-end vocabularies.

``WordEndBpe`` reads a tokenizer file (JSON) whose words end in a suffix such
as ``</w>``. A word's bytes form a doubly linked list of symbols; a priority
queue holds the ranks of the merges that neighbours allow. The best merge is
taken first, and entries whose symbols have changed meanwhile are skipped.
Decoding looks ids up in the vocabulary and joins the strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from array import array
from functools import lru_cache

from pyspark.sql import DataFrame

from threadlens.llm.texts import WordTable, load_tokenizer, map_texts


#: Characters other than Latin, Greek, Cyrillic, Chinese, Japanese and Korean letters without separate marks, and common
#: punctuation. Unicode versions disagree on the case and kind of some of these, so the tokenizers library decides them.
UNUSUAL = re.compile("[^\t\n\r -~\xa0-įı-žΑ-ΡΣ-ώЀ-џ\u2013-\u2026ぁ-ゖァ-ヺ一-龥가-힣]")
#: The lower-case letters and the digits among the others, for patterns in Python's faster engine.
USUAL_LETTERS, USUAL_DIGITS = "a-zªµºß-öø-įı-žά-ώа-џぁ-ゖァ-ヺ一-龥가-힣", "0-9²³¹¼-¾"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordEndBpe:
    """Encoder and decoder for one vocabulary file with word-end symbols.

    Texts are composed (NFC), lower-cased and split by the file's pattern. The
    parts of a text with unusual characters are prepared by the tokenizers library.
    Special strings such as ``<|endoftext|>`` inside a text take their own id.
    A file of another kind raises ``ValueError``.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.suffix or spec["decoder"] is not None:
            raise ValueError("expected a BPE vocabulary with a word-end suffix and no decoder")
        vocab = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.at_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = re.compile(pattern.replace(r"\p{L}", USUAL_LETTERS).replace(r"\p{N}", USUAL_DIGITS))
        self.strings = {i: s for s, i in (vocab | special).items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        symbols = byte_symbols()
        self.bytes = {s: b for b, s in enumerate(symbols)}
        self.library = load_tokenizer(tokenizer_json)
        self.inner = [vocab[s] for s in symbols]
        self.last = [vocab[s + self.suffix] for s in symbols]

    @staticmethod
    def lower(text: str) -> str:
        """Lower-case a text without unusual characters. A capital sigma becomes a plain small one wherever it stands."""
        return text.replace("Σ", "σ").lower()

    def split(self, text: str) -> list[str]:
        """The normalised words of a text without special strings."""
        if not UNUSUAL.search(text):
            return self.pattern.findall(self.lower(text))
        words = []
        for part in text.split(" "):
            if UNUSUAL.search(part):
                found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                words += [bytes(map(self.bytes.__getitem__, word)).decode() for word, _ in found]
            else:
                words += self.split(part)
        return words

    def merge(self, word: str) -> list[int]:
        """Ids of one normalised word."""
        data = word.encode()
        ids = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merges = self.merges
        queue = [(*merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            _, made, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= n or (ids[i], ids[j]) != pair:
                continue  # a neighbour was merged since this entry was queued
            ids[i], ids[j] = made, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (found := merges.get(pair := (made, ids[k]))):
                    heapq.heappush(queue, (*found, i, pair))
            if (h := before[i]) >= 0 and (found := merges.get(pair := (ids[h], made))):
                heapq.heappush(queue, (*found, h, pair))
        return [i for i in ids if i >= 0]

    def words(self, text: str) -> list[str]:
        """The normalised words of a text, and its special strings as they stand."""
        if self.at_special is None:
            return self.split(text)
        first, *rest = self.at_special.split(text)
        words = self.split(first)
        for special, part in zip(rest[::2], rest[1::2]):
            words.append(special)
            words += self.split(part)
        return words

    def encode(self, text: str) -> list[int]:
        return [i for word in self.words(text) for i in ([self.special[word]] if word in self.special else self.merge(word))]

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=1)
def worker_table(tokenizer_json: str) -> tuple[WordEndBpe, WordTable]:
    """The worker's encoder and the ids of words it has learnt, kept from task to task."""
    bpe = WordEndBpe(tokenizer_json)
    special = {s: i.to_bytes(4, "little") for s, i in bpe.special.items()}
    return bpe, WordTable(lambda new: [array("i", bpe.merge(w)).tobytes() for w in new], special)


def encode_and_decode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    Returns the id column, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8). A null or empty text has no tokens and decodes to
    the empty text. Rows are independent: repeated rows and ids stay.
    """

    def make():
        bpe, table = worker_table(tokenizer_json)

        def compute(texts: list[str]) -> list[list]:
            counts, ids_sha, text_sha = [], [], []
            for values in table.look_up([bpe.words(t) for t in texts]):
                ids = b"".join(values)
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(bpe.decode(memoryview(ids).cast("I").tolist()).encode()).hexdigest())
            return [counts, ids_sha, text_sha]

        return compute

    return map_texts(docs, make, "n_tokens long, ids_sha256 string, decoded_sha256 string", (id_col,), text_col)
