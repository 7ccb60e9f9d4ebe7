"""Byte-pair encoding and decoding of texts, sharing the work of common word beginnings.

A word's encoding ends in one token, and what stands before that token is the
encoding of a shorter beginning of the word. So it is enough to know the last
token of every beginning. New words are walked in order, which visits the
nodes of their trie depth first: each node gets its last token once, however
many words share it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_WORDS = 1 << 18
"""Words a worker remembers: those met lately, and those met before them."""
SIMPLE = regex.compile(r"[\x00-\x1b\x20-ɏ‐-‧€]*")
"""Texts whose lower case and white space Python and the tokenizer see alike, and that are in composed form."""


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer's JSON file, by default the word tokenizer in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class Merges:
    """Which tokens byte-pair encoding leaves side by side."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        raw = lambda text: text.translate(RAW)
        self.rank, self.halves, self.joint = {}, {}, {}
        for rank, (a, b) in enumerate(model["merges"]):
            token = model["vocab"][a + b]
            pair = model["vocab"][a], model["vocab"][b]
            self.rank[token], self.halves[token], self.joint[pair] = rank, pair, rank
        self.inner: dict[str, int] = {}
        self.last: dict[str, int] = {}
        for text, token in sorted(model["vocab"].items(), key=lambda x: self.rank.get(x[1], -1)):
            if token in self.rank and not self._apart(*self.halves[token], self.rank[token]):
                continue  # its halves never meet, so the token never occurs
            ends = text.endswith(self.end) and text != self.end
            (self.last if ends else self.inner)[raw(text[: -len(self.end)] if ends else text)] = token
        self.longest = max(map(len, [*self.inner, *self.last]))
        self.known: dict[tuple[int, int], bool] = {}

    def _apart(self, a: int, b: int, limit: int) -> bool:
        """Whether no merge of a lower rank than ``limit`` crosses the border between a and b.

        Undoes both tokens' merges at the border, latest first. A pair that
        stood at the border until then would have merged if its rank is lower,
        or equal and further left.
        """
        rank, halves, joint = self.rank, self.halves, self.joint
        while True:
            if joint.get((a, b), limit) < limit:
                return False
            of_a, of_b = rank.get(a, -1), rank.get(b, -1)
            if of_a > of_b:
                a, limit = halves[a][1], of_a
            elif of_b >= 0:
                b, limit = halves[b][0], of_b + 1
            else:
                return True

    def encode(self, words: list[str]) -> Iterator[list[int]]:
        """Token IDs of sorted words, given as one character per byte."""
        inner, last, known, longest = self.inner, self.last, self.known, self.longest
        tokens, starts, before, depth = [0], [0], "", 0  # of the beginning of each length of the word before
        if len(known) > 1 << 19:
            known.clear()
        for word in words:
            n = len(word)
            same = 0
            while same < depth and same < n - 1 and word[same] == before[same]:
                same += 1
            del tokens[same + 1 :], starts[same + 1 :]
            for stop in range(same + 1, n + 1):
                table = last if stop == n else inner
                for start in range(max(0, stop - longest), stop):
                    token = table.get(word[start:stop])
                    if token is not None:
                        if not start:
                            break
                        pair = tokens[start], token
                        fits = known.get(pair)
                        if fits is None:
                            fits = known[pair] = self._apart(*pair, 1 << 62)
                        if fits:
                            break
                tokens.append(token)
                starts.append(start)
            before, depth = word, n - 1
            out, stop = [], n
            while stop:
                out.append(tokens[stop])
                stop = starts[stop]
            yield out[::-1]


def _byte_signs() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(i if i in plain else next(spare)) for i in range(256)]


RAW = {ord(c): i for i, c in enumerate(_byte_signs())}


class Codec:
    """Encodes texts by way of their words, which are cut at white space and remembered."""

    def __init__(self, content: str, library: bool = False):
        from tokenizers import Tokenizer, pre_tokenizers

        spec = json.loads(content)
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.merges = None if library else Merges(spec)
        # the same model for pieces that are cut already, which saves the library's slow patterns
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.ends = np.array([x.endswith(spec["model"]["end_of_word_suffix"]) for x in self.names])
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The text in lower case, cut at white space; special tokens are words of their own."""
        if self.cut and "<" in text:
            parts = self.cut.split(text)
            if len(parts) > 1:
                return [w for i, x in enumerate(parts) for w in (["\0" + x] if i % 2 else self.words(x))]
        if SIMPLE.fullmatch(text):
            return text.lower().split()
        return self.tokenizer.normalizer.normalize_str(text).split(" ")

    def pieces(self, word: str) -> list[str]:
        """What the tokenizer splits a word into before it merges, one character per byte."""
        if word.isascii() and word.isalpha():
            return [word]
        if SIMPLE.fullmatch(word):
            return [x.encode().decode("latin-1") for x in self.split.findall(word)]
        return [x.translate(RAW) for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]

    def learn(self, words: set[str]) -> None:
        """Encode words that the cache lacks, with the trie or with the tokenizers library."""
        new = words.difference(self.ids)
        # the library's coder keeps more, as it has no tables of its own
        if len(self.ids) + len(new) > (CACHED_WORDS if self.merges is None else CACHED_WORDS // 2):
            self.older, self.ids = self.ids, {}
            new = words
        self.ids.update({w: x for w in new if (x := self.older.get(w)) is not None})
        new = new.difference(self.ids)
        for word in [w for w in new if w[:1] == "\0" and w[1:] in self.special]:
            self.ids[word] = np.uint32(self.special[word[1:]]).tobytes()
            new = new - {word}
        if self.merges is None:
            self._learn_from_library(new)
            return
        pieces = {w: self.pieces(w) for w in new}
        distinct = sorted({x for found in pieces.values() for x in found})
        coded = dict(zip(distinct, self.merges.encode(distinct), strict=True))
        for word, found in pieces.items():
            self.ids[word] = np.array([i for x in found for i in coded[x]], "<u4").tobytes()

    def _learn_from_library(self, new: set[str]) -> None:
        """Encode the distinct pieces of words as one text; each ends in its only token that is marked as an end."""
        simple = new if SIMPLE.fullmatch("".join(new)) else {w for w in new if SIMPLE.fullmatch(w)}
        letters = set(filter(str.isalpha, simple))
        cut = {w: self.split.findall(w) for w in simple.difference(letters)}
        pieces = list(letters.union(*cut.values()).difference(self.ids))
        lines = [" ".join(pieces[i : i + 256]) for i in range(0, len(pieces), 256)]
        ids = np.fromiter(chain.from_iterable(x.ids for x in self.model.encode_batch_fast(lines, add_special_tokens=False)), "<u4")
        stops = (np.flatnonzero(self.ends[ids]) + 1) * 4
        if len(stops) == len(pieces):
            stream = ids.tobytes()
            self.ids.update(zip(pieces, [stream[a:b] for a, b in pairwise([0, *stops.tolist()])], strict=True))
            self.ids.update({w: b"".join([self.ids[x] for x in found]) for w, found in cut.items()})
        others = list(new.difference(self.ids))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.ids[word] = np.array(found.ids, "<u4").tobytes()

    def forget(self) -> None:
        """Drop all remembered words."""
        self.ids.clear()
        self.older.clear()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's IDs as little-endian unsigned 32-bit integers."""
        for low in range(0, len(texts), 256):
            cut = [self.words(x or "") for x in texts[low : low + 256]]
            self.learn(set(chain.from_iterable(cut)))
            for words in cut:
                yield b"".join(map(self.ids.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The tokens' names with spaces between, special ones included."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_codecs: dict[tuple[str, bool], Codec] = {}


def codec(content: str, library: bool = False) -> Codec:
    """This process's codec for a tokenizer, kept between tasks without the words of earlier ones."""
    key = sha256(content.encode()).hexdigest(), library
    if key not in _codecs:
        _codecs[key] = Codec(content, library)
    return _codecs[key]


def map_encoded(docs: DataFrame, id_column: str, text_column: str, tokenizer: str | None,
                columns: dict[str, str], make: Callable[[Codec, bytes], tuple]) -> DataFrame:
    """One row per text: its ID, then ``columns`` made from its token IDs."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                rows = [make(coder, ids) for ids in coder.encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(x) for x in zip(*rows, strict=True))], ["id", *columns])
        coder.forget()  # else the worker holds them while it runs other jobs

    made = ", ".join(f"{k} {v}" for k, v in columns.items())
    return (docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, {made}").withColumnRenamed("id", id_column))


def encode_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per row of ``docs``: the ID, ``ids`` (array<int>, without
    added special tokens; those that stand in the text are kept) and
    ``decoded``. Null texts are empty: no IDs, and an empty string. Other
    columns are ignored; an empty table gives no rows.
    """
    return map_encoded(docs, id_column, text_column, tokenizer, {"ids": "array<int>", "decoded": "string"},
                       lambda coder, ids: (np.frombuffer(ids, "<i4"), coder.decode(ids)))


def encode_ids(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None) -> DataFrame:
    """As ``encode_texts``, without the decoded text."""
    return map_encoded(docs, id_column, text_column, tokenizer, {"ids": "array<int>"}, lambda coder, ids: (np.frombuffer(ids, "<i4"),))


def encoding_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None) -> DataFrame:
    """As ``encode_texts``, with ``n_tokens`` and SHA-256 digests of the IDs and of the decoded text in their place."""
    return map_encoded(docs, id_column, text_column, tokenizer,
                       {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"},
                       lambda coder, ids: (len(ids) // 4, sha256(ids).hexdigest(), sha256(coder.decode(ids).encode()).hexdigest()))
