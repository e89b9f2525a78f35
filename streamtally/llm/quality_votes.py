"""Quality filter by weak supervision: rules vote or abstain, a latent-class model weighs them.

Each rule reads one measure of a text and votes good, bad, or not at all. The rules'
error rates are estimated by expectation-maximisation from their agreements over all
documents, without labels. A document is kept if the posterior probability that it is
good is at least one half, whatever single rules say. The model only needs the number
of documents per combination of votes, at most three to the power of the rule count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.words import SPACE, find_words, hash_spans, mix, row_sums, slices, windows
from streamtally.llm.work import stored

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[0xC0:] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_upper", "n_distinct_words"]

#: Each rule: a measure per document, the bound up to which it votes good, the bound from which it votes bad.
RULES: dict[str, tuple[str, float, float]] = {
    "symbols": ("n_symbols / word_chars", 0.01, 0.05),
    "repeated_lines": ("n_dup_lines / n_words", 0.002, 0.02),
    "repeated_words": ("n_repeat_words / n_words", 0.1, 0.3),
    "capitals": ("try_divide(n_upper, n_letters)", 0.1, 0.4),
    "few_letters": ("1 - n_letters / word_chars", 0.08, 0.2),
    "word_length": ("abs(word_chars / n_words - 5.5)", 2.0, 4.5),
    "vocabulary": ("1 - n_distinct_words / sqrt(n_words * 200)", 0.6, 0.8),
}


def _per_row_repeats(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs twice or more in its row, and the number of distinct values per row."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    _, first, at, count = np.unique(mix(hashes + mix(row.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
    return count[at] > 1, np.bincount(row[first], minlength=len(bounds) - 1)


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures of every text of a column."""
    words = find_words(column)
    data, offsets = words.data, words.offsets
    n_words = np.diff(words.first)
    solid = ~SPACE[data]
    whole = (data & 0xC0) != 0x80  # the first byte of each code point

    hashes = hash_spans(data, words.start, words.end)
    runs, bounds = windows(words, hashes, 3)
    twice, _ = _per_row_repeats(runs, bounds)
    covered = np.zeros(len(hashes), bool)
    at = np.repeat(words.first[:-1] - bounds[:-1], np.diff(bounds)) + np.arange(len(runs))
    for k in range(3):  # a repeated run has three words, as a row's only run never repeats
        covered[at[twice] + k] = True

    edge = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    start, end = edge[:-1], edge[1:] - (data[edge[1:] - 1] == 10) if len(data) else edge[1:]
    filled = row_sums(solid, edge) > 0
    start, end = start[filled], end[filled]
    lines = np.searchsorted(start, offsets)
    _, distinct_lines = _per_row_repeats(hash_spans(data, start, end), lines)
    _, distinct_words = _per_row_repeats(hashes, words.first)
    return {
        "n_words": n_words,
        "word_chars": row_sums(solid & whole, offsets),
        "n_symbols": row_sums(_SYMBOL[data], offsets),
        "n_dup_lines": np.diff(lines) - distinct_lines,
        "n_repeat_words": row_sums(covered, words.first),
        "n_letters": row_sums(_LETTER[data], offsets),
        "n_upper": row_sums(_UPPER[data], offsets),
        "n_distinct_words": distinct_words,
    }


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        columns = measure(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(columns[m].astype(np.int64)) for m in MEASURES)], ["doc_id", *MEASURES])


def votes(rules: dict[str, tuple[str, float, float]] = RULES) -> Column:
    """The rules' votes as text, one of + (good), - (bad) and . (abstains) per rule."""
    def vote(value: str, good: float, bad: float) -> Column:
        x = F.expr(value)
        return F.when(x <= good, "+").when(x >= bad, "-").otherwise(".")
    return F.concat(*(vote(*rule) for rule in rules.values()))


def fit_votes(patterns: list[str], counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Posterior probability of good for each combination of votes, by expectation-maximisation.

    Starts from the share of good votes, which also fixes which class is called good.
    """
    vote = np.array([["+-.".index(v) for v in p] for p in patterns])
    cast = np.maximum((vote < 2).sum(axis=1), 1)
    good = np.clip(((vote == 0).sum(axis=1) + 0.5) / (cast + 1), 0.02, 0.98)
    good = np.where((vote == 1).sum(axis=1) >= 2, np.minimum(good, 0.3), good)
    counts = counts.astype(float)
    for _ in range(steps):
        log = np.zeros((len(patterns), 2))
        for side, weight in enumerate((good * counts, (1 - good) * counts)):
            log[:, side] = np.log(weight.sum() + 1)
            for r in range(vote.shape[1]):
                seen = np.bincount(vote[:, r], weight, minlength=3) + 1
                log[:, side] += np.log(seen / seen.sum())[vote[:, r]]
        new = 1 / (1 + np.exp(np.clip(log[:, 1] - log[:, 0], -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return good


def vote_on_quality(docs: DataFrame, rules: dict[str, tuple[str, float, float]] = RULES) -> DataFrame:
    """One row per row of docs (doc_id, text): the measures, base_failed, votes, p_good and kept.

    base_failed marks texts with fewer than 50 words, or with more than half of their
    words inside three-word runs that occur twice or more; they are never kept. The
    others are kept if p_good is at least 0.5. Null texts have no words and fail.
    Repeated rows are judged each, alike. Other columns of docs are not read.
    """
    spark = docs.sparkSession
    schema = "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = stored(docs.select("doc_id", "text").mapInArrow(_measures, schema).withColumn("base_failed", failed), "measures")
    judged = measured.withColumn("votes", F.when(F.col("n_words") > 0, votes(rules)).otherwise("." * len(rules)))
    seen = judged.where("n_words > 0").groupBy("votes").count().toPandas().sort_values("votes")
    good = fit_votes(seen["votes"].tolist(), seen["count"].to_numpy()) if len(seen) else []
    model = spark.createDataFrame(list(zip(seen["votes"].tolist(), map(float, good))), "votes string, p_good double")
    return judged.join(F.broadcast(model), "votes", "left").withColumn("p_good", F.coalesce("p_good", F.lit(0.0))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("p_good") >= 0.5)).alias("kept"), "p_good", "votes")


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return vote_on_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
