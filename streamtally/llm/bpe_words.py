"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

A vocabulary with word ends is read from a tokenizer file. For every prefix of a word
there is exactly one last token that its encoding can end in: a token that ends there
and is compatible with the last token of the prefix before it, which means that no merge
crosses the boundary between the two earlier than either is complete. An automaton over
all tokens lists those that end at each place; following the stored tokens back from the
end of the word gives exactly the ids that applying the merges in order would give.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from streamtally.llm.words import slices

VOCABULARY = "word_bpe_49k.json"
_WORD_END = "\n"  # never the sign of a byte
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_CHUNK = re.compile("[^\t-\r \x85\xa0  -     　]+")
_ODD_SPACE = re.compile("[\x1c-\x1f]")  # white space to str.split alone


def byte_signs() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs, spare = {b: chr(b) for b in plain}, iter(range(256, 512))
    return [signs[b] if b in signs else chr(next(spare)) for b in range(256)]


class _Remembered(dict):
    """Values by text, made when first asked for; those not asked for between two turns are forgotten."""

    def __init__(self, make: Callable[[str], tuple[str, str]]):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, text: str) -> tuple[str, str]:
        found = self.older.get(text)
        if found is None:
            found = self.make(text)
        self[text] = found
        return found

    def turn(self) -> None:
        self.older = dict(self)
        self.clear()


def _joined(parts: list[tuple[str, str]]) -> tuple[str, str]:
    return " ".join(filter(None, map(itemgetter(0), parts))), " ".join(filter(None, map(itemgetter(1), parts)))


class WordEncoder:
    """Encodes and decodes texts with a vocabulary whose last token of a word carries a mark."""

    def __init__(self, path: str, cached: int = 250_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, self.end = spec["model"], spec["model"]["end_of_word_suffix"]
        self.text_of = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.special_split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        plain = lambda token: token.removesuffix(self.end) + _WORD_END if token.endswith(self.end) else token
        ids = {plain(t): i for t, i in model["vocab"].items()}
        self.merged, self.made, self.parts = {}, dict.fromkeys(ids.values(), -1), {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = ids[plain(left)], ids[plain(right)]
            whole = ids[plain(left) + plain(right)]
            if self.made[whole] < 0:
                self.made[whole], self.parts[whole] = rank, pair
            self.merged[pair] = rank
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if self.made[i] >= 0 or len(token.removesuffix(_WORD_END)) == 1:
                self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.signs = dict(enumerate(byte_signs()))
        self.fits: dict[int, bool] = {}  # by left << 32 | right
        self.chunks = _Remembered(self._chunk)  # ids and decoded texts of runs without white space
        self.words = _Remembered(self._word)  # the same of words without the punctuation around them
        self.cached = cached
        self.number = {i: str(i) for i in self.text_of}

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined text is encoded.

        Goes back in time: the later made of the two parts that meet is taken apart, and
        a merge of the parts counts if it comes before both were built into larger ones.
        """
        a, b, a_until, b_until = left, right, len(self.merged), len(self.merged)
        while True:
            rank = self.merged.get((a, b))
            if rank is not None and rank < a_until and rank <= b_until:
                return False
            if self.made[a] > self.made[b]:
                a_until, a = self.made[a], self.parts[a][1]
            elif self.made[b] >= 0:
                b_until, b = self.made[b], self.parts[b][0]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given as the signs of its bytes."""
        last, sizes, known = [-1] * (len(word) + 1), [0] * (len(word) + 1), self.fits
        for end, (size, token) in self.automaton.iter(word + _WORD_END):
            if last[end] >= 0:
                continue
            if size <= end:
                before = last[end - size]
                if before < 0:
                    continue
                pair = before << 32 | token
                fits = known.get(pair)
                if fits is None:
                    fits = known[pair] = self.compatible(before, token)
                if not fits:
                    continue
            last[end], sizes[end] = token, size
        ids, at = [], len(word)
        while at >= 0:
            ids.append(last[at])
            at -= sizes[at]
        return ids[::-1]

    def _word(self, word: str) -> tuple[str, str]:
        plain = word.isascii() and word.isprintable()  # such characters stand for themselves
        ids = self.encode_word(word if plain else word.encode().decode("latin-1").translate(self.signs))
        return " ".join(map(self.number.__getitem__, ids)), self.decode(ids)

    def _chunk(self, chunk: str) -> tuple[str, str]:
        if self.special_split and "<" in chunk:
            parts = self.special_split.split(chunk)
            if len(parts) > 1:
                return _joined([(self.number[self.special[p]], p) if p in self.special else self._chunk(p) for p in parts if p])
        if chunk.isascii():
            chunk = chunk.lower()
            if chunk.isalpha():
                return self.words[chunk]
        else:
            chunk = unicodedata.normalize("NFC", chunk)
            chunk = "".join(map(str.lower, chunk)) if "Σ" in chunk else chunk.lower()  # each letter by itself
        return _joined([self.words[word] for word in _SPLIT.findall(chunk)])

    def encode_and_decode(self, text: str) -> tuple[str, str]:
        """The ids of a text and the text they decode to, each joined by spaces."""
        chunks = _CHUNK.findall(text) if _ODD_SPACE.search(text) else text.split()
        found = _joined(list(map(self.chunks.__getitem__, chunks)))
        for memory in (self.chunks, self.words):
            if len(memory) >= self.cached:
                memory.turn()
        if len(self.fits) >= 300_000:
            self.fits = {}
        return found

    def forget(self) -> None:
        """Drop the remembered words and pairs; a Python worker goes on to other tasks with what it holds."""
        self.fits, self.chunks, self.words = {}, _Remembered(self._chunk), _Remembered(self._word)

    def encode(self, text: str) -> list[int]:
        """Ids of a text."""
        return [int(i) for i in self.encode_and_decode(text)[0].split()]

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, word marks included, joined by spaces."""
        return " ".join(map(self.text_of.__getitem__, ids))


_encoders: dict[str, WordEncoder] = {}  # one for each file and Python worker


def _encoder(name: str) -> WordEncoder:
    if name not in _encoders:
        _encoders[name] = WordEncoder(SparkFiles.get(name))
    return _encoders[name]


def ship_vocabulary(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to all executors; returns the name under which they find it."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Rows (doc_id, ids, decoded) for every row of docs (doc_id, text).

    Null and blank texts have no ids and decode to an empty text. The names of special
    tokens in a text become those tokens. Repeated rows are encoded each; other columns
    are not read. vocabulary is the path of a tokenizer file on the driver.
    """
    name = ship_vocabulary(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in slices(batches, "text", 2 << 20):
            found = [encoder.encode_and_decode(t or "") for t in batch["text"].to_pylist()]
            ids = [np.array(row.split(), np.int32) for row, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array([decoded for _, decoded in found])],
                ["doc_id", "ids", "decoded"])
        encoder.forget()
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def digest_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Rows (doc_id, n_tokens, ids_sha256, decoded_sha256): digests of what encode_texts returns."""
    name = ship_vocabulary(docs.sparkSession, vocabulary)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in slices(batches, "text", 2 << 20):
            found = [encoder.encode_and_decode(t or "") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([ids.count(" ") + 1 if ids else 0 for ids, _ in found], pa.int64()),
                 pa.array([digest(ids) for ids, _ in found]), pa.array([digest(decoded) for _, decoded in found])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        encoder.forget()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def documents_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, with the vocabulary in the folder TOKENIZER_DIR."""
    return digest_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
