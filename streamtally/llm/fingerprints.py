"""Document fingerprints: bottom-k sketches of word-run hashes.

A sketch keeps the k smallest distinct hashes of a text's runs of n words. Sketches of
parts merge into the sketch of the whole; two sketches estimate resemblance and
containment, one alone the number of distinct runs. With k = 128 the standard error of
a resemblance is at most 0.045; texts with up to k distinct runs are compared exactly.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.words import find_words, hash_spans, slices, windows

K, N = 128, 5
_NULL = -(1 << 63)  # null ids sort first


def sketches(column: pa.Array, k: int = K, n: int = N) -> list[np.ndarray]:
    """Ascending smallest distinct run hashes of every text; none for a text without words."""
    words = find_words(column)
    runs, bounds = windows(words, hash_spans(words.data, words.start, words.end), n)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        part, want = runs[a:b], 4 * k
        while want < len(part):  # repeated runs may use up places, so look further if too few are left
            low = np.unique(np.partition(part, want)[:want])
            if len(low) > k:
                break
            want *= 4
        else:
            low = np.unique(part)
        out.append(low[:k])
    return out


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    """Sketch of the union of two sets of runs."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated Jaccard similarity; two empty sketches are alike."""
    both = merge(a, b, k)
    return len(np.intersect1d(np.intersect1d(a, b, True), both, True)) / len(both) if len(both) else 1.0


def distinct_runs(a: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct runs."""
    return float(len(a)) if len(a) < k else (k - 1) / (float(a[k - 1]) / 2.0**64)


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of a's runs that b has too."""
    if len(a) == 0:
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct_runs(merge(a, b, k), k) / distinct_runs(a, k))


def to_text(sketch: np.ndarray) -> str:
    """A sketch as text: its 64-bit hashes in base64."""
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    """The sketch that to_text wrote."""
    return np.frombuffer(base64.b64decode(text), "<u8")


def fingerprint(docs: DataFrame, k: int = K, n: int = N) -> DataFrame:
    """Rows (doc_id, fingerprint, n_runs) for every row of docs (doc_id, text); null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own = sketches(batch["text"], k, n)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([to_text(s) for s in own]), pa.array([distinct_runs(s, k) for s in own])],
                ["doc_id", "fingerprint", "n_runs"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string, n_runs double")


def _ranges(docs: DataFrame, rows_per_range: int) -> np.ndarray:
    """Ascending doc_ids at which ranges of about rows_per_range rows begin; the first is the smallest."""
    key = F.coalesce("doc_id", F.lit(_NULL))
    total = docs.select("doc_id").count()
    n = max(1, round(total / rows_per_range))
    first = docs.agg(F.min(key), F.percentile_approx(key, [i / n for i in range(n)], max(10_000, 10 * n))).first()
    return np.unique([first[0] or 0, *(first[1] or [])]).astype(np.int64)


def _place(starts: np.ndarray):
    """Deal texts to their ranges, compressed; the row that begins a range also closes the one before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in slices(batches, "text"):
            key = batch["key"].to_numpy()
            part = np.searchsorted(starts, key, "right") - 1
            text = pa.array([pack.compress((t or "").encode()) for t in batch["text"].to_pylist()], pa.binary())
            heads = np.flatnonzero(starts[part] == key)
            rows = np.concatenate([np.arange(len(key)), heads])
            guest = np.arange(len(rows)) >= len(key)
            part = np.where(guest, (part[rows] - 1) % len(starts), part[rows])
            own = batch.select(["doc_id", "key", "tie"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int32)), pa.array(guest), *own.columns, text.take(pa.array(rows))],
                ["part", "guest", "doc_id", "key", "tie", "packed"])
    return run


def _compare(k: int, n: int):
    """Fingerprint each text, its edited text and the next one; rows come in order within each range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        last = None  # the row still waiting for the next text
        for batch in slices(batches, "packed", 2 << 20):
            texts = [unpack.decompress(t) for t in batch["packed"].to_pylist()]
            own = sketches(pa.array(texts, pa.binary()).cast(pa.string()), k, n)
            pairs = []
            for row in zip(batch["part"].to_pylist(), batch["guest"].to_pylist(), batch["doc_id"].to_pylist(), texts, own):
                if last and last[0] == row[0] and not last[1]:
                    text, after = last[3].decode(), row[3].decode()
                    half = len(text) // 2
                    pairs.append((last, row, len(text), text[: len(text) - half] + after[:half]))
                last = row
            edited = [e for *_, e in pairs]
            for a in range(0, len(pairs), 1024):
                part = pairs[a : a + 1024]
                changed = sketches(pa.array(edited[a : a + 1024], pa.string()), k, n)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([x[2] for x, *_ in part], pa.int64()),
                    "n_chars": pa.array([c for _, _, c, _ in part], pa.int64()),
                    "edited_sha256": [hashlib.sha256(e.encode()).hexdigest() for *_, e in part],
                    "fingerprint": [to_text(x[4]) for x, *_ in part],
                    "edited_fingerprint": [to_text(s) for s in changed],
                    "near_edited": [resemblance(x[4], s, k) for (x, *_), s in zip(part, changed)],
                    "near_next": [resemblance(x[4], y[4], k) for x, y, *_ in part],
                })
    return run


def compare_with_edits(docs: DataFrame, k: int = K, n: int = N, rows_per_range: int = 2048) -> DataFrame:
    """Fingerprint every text of docs (doc_id, text) and an edited form of it, and compare them.

    The edited text is the text with its last half (rounded down, in code points) replaced by
    the beginning of the next document in ascending doc_id, as many code points or all there
    are; the last document takes from the first. Null texts count as empty, null ids come
    first, rows that share an id are ordered by a hash of their text, and each gets its row.
    near_edited and near_next estimate the resemblance to the edited and to the next text.
    Texts cross the network once, compressed, to ranges of doc_id that each task reads in order.
    """
    docs = docs.select("doc_id", "text")
    starts = _ranges(docs, rows_per_range)
    keyed = docs.withColumns({"key": F.coalesce("doc_id", F.lit(_NULL)), "tie": F.xxhash64("text")})
    placed = keyed.mapInArrow(_place(starts), "part int, guest boolean, doc_id long, key long, tie long, packed binary")
    return placed.repartitionById(len(starts), "part").sortWithinPartitions("part", "guest", "key", "tie").mapInArrow(
        _compare(k, n),
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double")


def documents_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return compare_with_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
