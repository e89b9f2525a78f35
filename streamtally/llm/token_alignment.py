"""Alignment of two tokenizers' tokens over the same bytes, and how often the corpus links two ids.

Both vocabularies cut a text's bytes into tokens. Sorted by start, tokens of both kinds
coalesce into groups: a group ends where the next token starts at or after the furthest
end so far, which is where both tokenizers cut. Inside a group every overlapping pair of
tokens is a link. The texts are encoded once and their ids kept in a working table; one
pass counts each id pair over the corpus, a second one looks the counts up. Counts of
frequent pairs are copied to all tasks, up to a fixed number; links of rarer pairs are
joined to their counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.bpe_words import byte_signs, ship_vocabulary
from streamtally.llm.words import slices
from streamtally.llm.work import stored

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
COPIED_PAIRS = 1 << 20  # 16 bytes each in every Python worker
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SHIFT = 20  # an id pair is a << 20 | b
_SLICE = 1 << 18  # bytes of text encoded, and of ids aligned, at once


class TokenPair:
    """Two tokenizers: A from a byte-level BPE file, B from a SentencePiece model."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as file:
            spec = json.load(file)
        value = {sign: byte for byte, sign in enumerate(byte_signs())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(value.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding(os.path.basename(byte_path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of A and B for every text; none of either where one of them does not give the text's bytes back."""
        a_ids, b_ids = [], []
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            a = self.a.encode_ordinary(" " + text) if text else []
            whole = (" " + text).encode() if text else b""
            same = b"".join(map(self.b_bytes.__getitem__, b)) == whole == b"".join(map(self.a_bytes.__getitem__, a))
            a_ids.append(a if same else [])
            b_ids.append(b if same else [])
        return a_ids, b_ids

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of every token of A and of B."""
        return np.array(list(map(len, self.a_bytes))), np.array(list(map(len, self.b_bytes)))


@dataclass
class Alignment:
    """Groups and links of many texts laid end to end; *_first give each text's first group and link, and their number."""

    a_group: np.ndarray
    b_group: np.ndarray
    group_first: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    link_first: np.ndarray


def coalesce(a_size: np.ndarray, b_size: np.ndarray, a_first: np.ndarray) -> Alignment:
    """Align tokens given by their sizes in bytes; both kinds must fill each text without gaps.

    a_first holds the n + 1 bounds of the texts' A tokens. Texts never share a group,
    as both kinds end where a text ends. link_a and link_b are places in a_size and b_size.
    """
    n_a = len(a_size)
    ends = np.concatenate([np.cumsum(a_size), np.cumsum(b_size)])
    starts = ends - np.concatenate([a_size, b_size])
    kind = np.repeat(np.array([0, 1], np.int8), [n_a, len(b_size)])
    order = np.lexsort((kind, starts))
    start, reach = starts[order], np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = start[1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    # where a token starts, it meets the latest token of the other kind, which still runs there
    last = np.ones(len(order), bool)
    last[:-1] = start[1:] != start[:-1]
    from_a = order < n_a
    latest_a = np.maximum.accumulate(np.where(from_a, order, 0))[last]
    latest_b = np.maximum.accumulate(np.where(from_a, 0, order - n_a))[last]
    text_start = np.concatenate([[0], ends[:n_a]])[a_first]
    return Alignment(group[:n_a], group[n_a:], np.searchsorted(start[opens], text_start), latest_a, latest_b, np.searchsorted(start[last], text_start))


def _spelled(a: np.ndarray, b: np.ndarray, found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """The groups as text, `a1,a2|b1;a3|b2`, for all texts at once, and where each group ends, its semicolon included."""
    groups = int(found.group_first[-1])
    a_count, b_count = np.bincount(found.a_group, minlength=groups), np.bincount(found.b_group, minlength=groups)
    ids = np.empty(len(a) + len(b), np.int64)
    a_at = np.arange(len(a)) + (np.cumsum(b_count) - b_count)[found.a_group]
    b_at = np.arange(len(b)) + np.cumsum(a_count)[found.b_group]
    ids[a_at], ids[b_at] = a, b
    mark = np.full(len(ids), ord(","), np.uint8)
    group_end = np.cumsum(a_count + b_count)
    mark[group_end - b_count - 1] = ord("|")
    mark[group_end - 1] = ord(";")
    width = len(str(int(ids.max(initial=0))))
    signs = np.empty((len(ids), width + 1), np.uint8)
    used = np.ones((len(ids), width + 1), bool)
    for k in range(width):
        power = 10 ** (width - 1 - k)
        signs[:, k] = ids // power % 10 + 48
        used[:, k] = (ids >= power) | (k == width - 1)
    signs[:, width] = mark
    return signs[used], np.cumsum(used.sum(axis=1))[group_end - 1]


_tokenizers: dict[tuple[str, str], TokenPair] = {}  # one for each pair of files and Python worker


def _tokenizer(a: str, b: str) -> TokenPair:
    if (a, b) not in _tokenizers:
        _tokenizers[a, b] = TokenPair(SparkFiles.get(a), SparkFiles.get(b))
    return _tokenizers[a, b]


def _packed(ids: list[list[int]], kind: type) -> pa.Array:
    """Lists of ids as binary values; half the size of integer lists for up to 65,536 ids."""
    ends = np.cumsum([0, *map(len, ids)]) * np.dtype(kind).itemsize
    flat = np.fromiter(chain.from_iterable(ids), kind)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])


def _ids(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The ids packed in a column, one after another, and the n + 1 bounds of its rows."""
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat.view(kind).astype(np.int64), (ends - ends[0]) // np.dtype(kind).itemsize


def _id_kind(sizes: np.ndarray) -> type:
    return np.uint16 if len(sizes) <= 1 << 16 else np.uint32


def encode_both(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, kinds: tuple[type, type]) -> DataFrame:
    """Rows (row, doc_id, a, b) with the ids of both tokenizers for every row of docs (doc_id, text), in a working table.

    Ids are packed as unsigned integers of the given kinds; row numbers the rows.
    Texts that are null or empty, or that either tokenizer does not give back byte by byte, have no ids.
    """
    names = [ship_vocabulary(docs.sparkSession, path) for path in (byte_vocabulary, piece_vocabulary)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizer(*names)
        for batch in slices(batches, "text", _SLICE):
            a, b = pair.encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _packed(a, kinds[0]), _packed(b, kinds[1])], ["doc_id", "a", "b"])

    tokens = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, a binary, b binary")
    return stored(tokens.withColumn("row", F.monotonically_increasing_id()), "tokens", compression="zstd")


def count_links(tokens: DataFrame, a_size: np.ndarray, b_size: np.ndarray) -> DataFrame:
    """Rows (pair, n): how many links of the whole table hold each pair of ids, a << 20 | b."""
    kinds = _id_kind(a_size), _id_kind(b_size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "a", _SLICE):
            (a, a_first), (b, _) = _ids(batch["a"], kinds[0]), _ids(batch["b"], kinds[1])
            found = coalesce(a_size[a], b_size[b], a_first)
            pair, n = np.unique(a[found.link_a] << _SHIFT | b[found.link_b], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    return tokens.select("a", "b").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, most: int) -> int:
    """The least count whose pairs, with all more frequent ones, number at most most."""
    size = F.floor(8 * F.log2("n")).cast("int")
    left, least = most, 1 << 62
    for row in counts.groupBy(size.alias("size")).agg(F.count("*").alias("pairs"), F.min("n").alias("least")).orderBy(F.desc("size")).collect():
        left -= row.pairs
        if left < 0:
            return least
        least = row.least
    return 0


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, copied_pairs: int = COPIED_PAIRS) -> DataFrame:
    """One row per row of docs (doc_id, text): its tokens, groups, links and the links' counts in the corpus.

    Columns are doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256. A
    link is best if no other A id meets its B id more often in the corpus. Texts without
    tokens (see encode_both) have zeros and an empty groups_sha256. Repeated rows count and
    are returned each; other columns are not read. An empty table gives an empty result.
    copied_pairs bounds how many pairs' counts each worker holds; it changes no result.
    """
    spark = docs.sparkSession
    a_size, b_size = TokenPair(byte_vocabulary, piece_vocabulary).sizes()
    kinds = _id_kind(a_size), _id_kind(b_size)
    tokens = encode_both(docs, byte_vocabulary, piece_vocabulary, kinds)
    counts = stored(count_links(tokens, a_size, b_size), "pair-counts")
    highest = np.zeros(len(b_size), np.int64)
    for b, n in counts.groupBy(F.col("pair").bitwiseAND((1 << _SHIFT) - 1).alias("b")).agg(F.max("n")).collect():
        highest[b] = n
    least = _frequent(counts, copied_pairs)
    known = counts.where(F.col("n") >= least).toPandas().sort_values("pair")
    copied = spark.sparkContext.broadcast((known["pair"].to_numpy(np.int64), known["n"].to_numpy(np.int64), highest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, highest = copied.value
        low = (1 << _SHIFT) - 1
        for batch in slices(batches, "a", _SLICE):
            (a, a_first), (b, b_first) = _ids(batch["a"], kinds[0]), _ids(batch["b"], kinds[1])
            found = coalesce(a_size[a], b_size[b], a_first)
            link, first = a[found.link_a] << _SHIFT | b[found.link_b], found.link_first
            at = np.minimum(np.searchsorted(pairs, link), max(len(pairs) - 1, 0))
            have = pairs[at] == link if len(pairs) else np.zeros(len(link), bool)
            n = np.where(have, times[at], 0) if len(pairs) else np.zeros(len(link), np.int64)
            total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
            rare = np.concatenate([[0], np.cumsum(~have)])[first]
            signs, group_end = _spelled(a, b, found) if len(a) else (np.zeros(0, np.uint8), np.zeros(0, np.int64))
            text, cut = signs.tobytes(), np.concatenate([[0], group_end])[found.group_first]
            digests = [hashlib.sha256(text[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(cut[:-1].tolist(), cut[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], *map(pa.array, (np.diff(a_first).astype(np.int64), np.diff(b_first).astype(np.int64), np.diff(found.group_first),
                 np.diff(first), total(have & (n == highest[link & low])), total(n))), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(link[~have]))],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rare"])

    fields = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, rare array<long>"
    known_part = stored(tokens.mapInArrow(run, fields), "alignments")
    best_of = spark.createDataFrame([(i, n) for i, n in enumerate(highest.tolist())], "b int, highest long")  # one row per id of B
    rare_counts = counts.where(F.col("n") < least).withColumn("b", F.col("pair").bitwiseAND((1 << _SHIFT) - 1).cast("int")).join(F.broadcast(best_of), "b")
    rest = known_part.select("row", F.explode("rare").alias("pair")).join(rare_counts, "pair").groupBy("row").agg(
        F.count_if(F.col("n") == F.col("highest")).alias("more_best"), F.sum("n").alias("more_sum"))
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return known_part.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "more_best"), plus("count_sum", "more_sum"), "groups_sha256")


def documents_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of every document under the two vocabularies in the folder TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), *(os.path.join(folder, name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)))
