"""Similarity join on word n-grams: MinHash candidates, Bayesian pruning, exact verification.

Two texts are linked if the Jaccard similarity of their sets of five-word runs reaches
the threshold. Texts with equal sets (exact copies among them) form one node that is
compared once. Nodes that agree in a band of MinHash values are candidates; candidates
are gathered by connected component, and large components are cut into blocks that meet
pair by pair, so that no task holds a whole group and no pair is ever written out.

Within a block, MinHash values are compared a few at a time. After each step a pair is
dropped if the posterior probability (uniform prior) that its similarity reaches the
threshold has fallen below the tolerance; the remaining pairs are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.components import components
from streamtally.llm.words import find_words, hash_spans, mix, row_sums, slices, windows
from streamtally.llm.work import stored

BANDS, BAND_ROWS = 25, 5  # a pair at 0.8 shares no band with probability 5e-5
STEP = 25  # MinHash values compared between two prunings

_rng = np.random.default_rng(20)
_FACTOR = (_rng.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_SHIFT = _rng.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint64).astype(np.uint32)


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of n words of every text."""
    words = find_words(column)
    runs, bounds = windows(words, hash_spans(words.data, words.start, words.end), n)
    return [np.unique(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    out = None
    for a in range(0, len(x), 4096):
        low = (_FACTOR[:, None] * x[None, a : a + 4096] + _SHIFT[:, None]).min(axis=1)
        out = low if out is None else np.minimum(out, low)
    return out


def set_key(shingles: np.ndarray) -> int:
    """One value for equal sets, as a signed 64-bit integer."""
    with np.errstate(over="ignore"):
        key = mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))
    return int(key.view(np.int64)[0])


def prune_table(threshold: float, tolerance: float) -> np.ndarray:
    """Fewest equal values, out of 0, STEP, 2 STEP ... compared, with which a pair stays."""
    grid = np.linspace(0, 1, 4001)[1:-1]
    least = [0]
    for n in range(STEP, BANDS * BAND_ROWS + 1, STEP):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log1p(-grid)
        weight = np.exp(log - log.max(axis=1, keepdims=True))
        reach = weight[:, grid >= threshold].sum(axis=1) / weight.sum(axis=1)
        least.append(int(np.argmax(reach >= tolerance)))
    return np.array(least)


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, threshold: float, tolerance: float):
    """Pairs (i, j) of two lists of sets that reach the threshold; with one list, those with i < j."""
    least = prune_table(threshold, tolerance)
    other = left if right is None else right
    a = np.array([min_hashes(s) for s in left])
    b = a if right is None else np.array([min_hashes(s) for s in other])
    _, ids = np.unique(np.concatenate([*left, *(right or [])]), return_inverse=True)
    sizes = np.array([len(s) for s in other])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    mine = np.concatenate([[0], np.cumsum([len(s) for s in left])])
    theirs = ids[: mine[-1]] if right is None else ids[mine[-1] :]
    mark = np.zeros(ids.max() + 1, bool)
    for i, s in enumerate(left):
        j = np.arange(i + 1 if right is None else 0, len(other))
        same = np.zeros(len(j), np.int64)
        for k, need in enumerate(least[1:]):
            part = slice(k * STEP, (k + 1) * STEP)
            same += (b[j, part] == a[i, part]).sum(axis=1)
            stay = same >= need
            j, same = j[stay], same[stay]
        if len(j) == 0:
            continue
        own = ids[mine[i] : mine[i + 1]]
        mark[own] = True
        size = sizes[j]
        starts = np.concatenate([[0], np.cumsum(size)])
        flat = np.arange(starts[-1]) + np.repeat(ends[j] - starts[:-1], size)
        both = row_sums(mark[theirs[flat]], starts)
        mark[own] = False
        for x in j[both >= threshold * (len(s) + size - both) - 1e-9]:
            yield i, int(x)


def _bands(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, bands = [], []
            for s in shingle_sets(batch["text"], n):
                keys.append(set_key(s))
                if len(s):
                    rows = min_hashes(s).reshape(BANDS, BAND_ROWS).astype(np.uint64)
                    h = np.arange(BANDS, dtype=np.uint64)
                    for k in range(BAND_ROWS):
                        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
                    bands.append(h.view(np.int64))
                else:
                    bands.append(np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["digest"], pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "digest", "node", "bands"])
    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], n)
            same = pa.array([set_key(s) == k for s, k in zip(sets, batch["node"].to_pylist())], pa.bool_())
            out = batch.select(["component", "size", "node", "copies"]).append_column(
                "shingles", pa.array([s.tobytes() for s in sets], pa.binary()))
            yield out.filter(same)  # another text under a repeated doc_id
    return run


def _links(threshold: float, tolerance: float):
    """Links within a group of whole components, or between two blocks of a large one."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("node", "ascending")])
        part, node = table["component"].to_numpy(), table["node"].to_numpy()
        if (again := (part[1:] == part[:-1]) & (node[1:] == node[:-1])).any():  # rows repeated under one doc_id
            return run(table.filter(pa.array(np.concatenate([[True], ~again]))))
        copies = table["copies"].to_numpy()
        block, low, high = (table[c].to_numpy() for c in ("block", "low", "high"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for c in table["shingles"].chunks for x in c]
        cuts = np.flatnonzero(np.diff(part)) + 1
        links, least = np.zeros(len(node), np.int64), node.copy()
        for rows in np.split(np.arange(len(node)), cuts):
            a, b = rows, None
            if low[rows[0]] != high[rows[0]]:
                a, b = rows[block[rows] == low[rows[0]]], rows[block[rows] == high[rows[0]]]
            if len(rows) < 2 or b is not None and not (len(a) and len(b)):
                continue
            for i, j in linked_pairs([sets[x] for x in a], None if b is None else [sets[x] for x in b], threshold, tolerance):
                x, y = a[i], (a if b is None else b)[j]
                links[x] += copies[y]
                links[y] += copies[x]
                while least[x] != least[y]:  # join the two trees that the smallest nodes head
                    x, y = (x, y) if least[x] > least[y] else (y, x)
                    old, least[x] = least[x], least[y]
                    x = rows[np.searchsorted(node[rows], old)]
        return pa.table({"node": node, "links": links, "least": least})
    return run


def near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, tolerance: float = 1e-4, block_rows: int = 1024
) -> DataFrame:
    """Rows (doc_id, class_id, n_links), one per row of docs (doc_id, text).

    n_links counts the other documents whose similarity reaches the threshold, copies
    included. Documents joined by a chain of links share class_id, their smallest doc_id.
    Texts of fewer than n words have one run: all their words. Null and blank texts are
    copies of each other. Rows with a null doc_id are compared like others; a class of
    such rows alone has a null class_id. Repeated rows count as further copies. Other
    columns of docs are not read. tolerance is the chance of a true link at which a pair
    is given up unverified.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"))
    rows = stored(docs.mapInArrow(_bands(n), "doc_id long, digest long, node long, bands array<long>"), "bands")
    band = rows.select("node", F.explode("bands").alias("band"))
    shared = band.groupBy("band").agg(F.min("node").alias("v"), F.max("node").alias("last")).where("v <> last")
    found = stored(components(band.join(shared.select("band", "v"), "band").select(F.col("node").alias("u"), "v")), "candidates")
    nodes = rows.groupBy("node").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("sample"))
    size = found.groupBy("root").agg(F.count("*").alias("size"))
    members = stored(found.join(nodes, "node").join(size, "root").withColumnRenamed("root", "component"), "members")
    # members grow with the corpus, so they are never broadcast, however few they are
    # a node's text is fetched by id and digest, as many rows can share an id or have none
    wanted = members.select("component", "size", "node", "copies", F.col("sample.doc_id").alias("id"), F.col("sample.digest").alias("wanted"))
    sets = docs.join(wanted.hint("merge"), docs.doc_id.eqNullSafe(F.col("id")) & (F.col("digest") == F.col("wanted"))).select(
        "component", "size", "node", "copies", "text").mapInArrow(
        _sets(n), "component long, size long, node long, copies long, shingles binary")
    groups = max(1, members.count() // block_rows)
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    sets = (
        sets.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        # small components share a group; each meeting of two blocks of a large one is a group
        .withColumn("meeting", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(groups)))
                    .otherwise(F.xxhash64("component", "low", "high")))
    )
    links = stored(
        sets.select("meeting", "component", "node", "copies", "shingles", "block", "low", "high")
        .groupBy("meeting").applyInArrow(_links(threshold, tolerance), "node long, links long, least long"), "links")
    roots = components(links.select(F.col("node").alias("u"), F.col("least").alias("v")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        nodes.join(roots, "node", "left").join(counts, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
    )
    least = classes.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.select("doc_id", "node").join(classes.select("node", "root", "n_links").join(least, "root"), "node").select(
        "doc_id", "class_id", "n_links")


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
