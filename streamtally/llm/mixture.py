"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted in tokens by source, language and topic. Raking finds one factor
for each source, language and topic so that the weighted tokens meet all three target
shares at once; documents are then drawn with probabilities in proportion to their
factors' product, so that the sample meets the targets in expectation. The size of the
sample is a stated share of all tokens. Cells too rare for their target are kept whole,
and what they fall short is reported. Sources may be many: they stay in a table, and each
pass returns only the sums by language and topic.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.words import find_words, hash_spans, row_sums
from streamtally.llm.work import stored

KEPT_SHARE = 0.75  # of all tokens, in the sample
TEMPER = 0.8  # default targets: observed shares to this power, which lifts the rare
CONTENT_BYTES = 8  # words from this length on speak for a topic
TOPIC_BITS = 2


def words_and_topics(column: pa.Array) -> pa.Array:
    """Number of words and topic of every text.

    A topic is a cell of like vocabularies: each long word votes by the bits of its hash,
    and the signs of the sums number the cell. Texts without long words are in cell 0.
    """
    words = find_words(column, lower=True)
    long_ = words.end - words.start >= CONTENT_BYTES
    hashes = hash_spans(words.data, words.start[long_], words.end[long_])
    first = np.concatenate([[0], np.cumsum(long_)])[words.first]
    topic = np.zeros(len(column), np.int32)
    for bit in range(TOPIC_BITS):
        votes = 2 * (hashes >> np.uint64(bit) & np.uint64(1)).astype(np.int64) - 1
        topic |= (row_sums(votes, first) > 0).astype(np.int32) << bit
    return pa.StructArray.from_arrays([pa.array(np.diff(words.first)), pa.array(topic)], ["n_tokens", "topic"])


def tempered(cells: DataFrame, by: str, temper: float = TEMPER) -> DataFrame:
    """Target shares (by, target): observed token shares to a power, not yet scaled to one."""
    return cells.groupBy(by).agg(F.pow(F.sum("tokens").cast("double"), F.lit(temper)).alias("target"))


def rake(cells: DataFrame, source_targets: DataFrame, lang_targets: DataFrame, topic_targets: DataFrame, passes: int = 100) -> DataFrame:
    """Rows (source, lang, topic, tokens, weight) for every cell (source, lang, topic, tokens) with tokens.

    Targets have rows (category, target); they are scaled to one over the categories that
    occur, and categories without a target get weight 0. Languages and topics are few and
    counted on the driver; each pass reads the table of sources once. Stops when no factor
    moves by more than a millionth.
    """
    spark = cells.sparkSession
    sides = []
    for name, targets in (("lang", lang_targets), ("topic", topic_targets)):
        named = targets.withColumnRenamed(name, "named")
        rows = (cells.where("tokens > 0").select(name).distinct().join(named, F.col(name).eqNullSafe(F.col("named")), "left")
                .select(name, "target").collect())
        rows.sort(key=lambda r: (r[0] is not None, r[0]))
        share = np.array([r.target or 0.0 for r in rows])
        sides.append(([r[0] for r in rows], share / max(share.sum(), 1e-300)))
    (langs, lang_share), (topics, topic_share) = sides
    number = lambda column, names: F.coalesce(*(F.when(F.col(column).eqNullSafe(F.lit(x)), F.lit(i)) for i, x in enumerate(names)), F.lit(0))
    slot = number("lang", langs) * len(topics) + number("topic", topics)
    counted = cells.where("tokens > 0").withColumns({"slot": slot, "tokens": F.col("tokens").cast("double")})
    rows = counted.groupBy("source").agg(F.collect_list(F.struct("slot", "tokens", "lang", "topic")).alias("cells"))  # at most a cell for each language and topic
    rows = rows.join(source_targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")), "left")
    rows = stored(rows.select("source", "cells", F.coalesce("target", F.lit(0.0)).alias("target")), "sources")
    total = rows.agg(F.sum("target")).first()[0] or 1.0
    shape = len(langs), len(topics)
    lang, topic = np.ones(shape[0]), np.ones(shape[1])

    def weighted(factor: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(factor.size)
            for batch in batches:
                cell, target = batch["cells"], batch["target"].to_numpy() / total
                row = np.repeat(np.arange(len(target)), np.diff(cell.offsets.to_numpy()))
                slots, tokens = (c.to_numpy() for c in cell.flatten().flatten()[:2])
                own = np.bincount(row, tokens * factor[slots], minlength=len(target))
                scale = np.divide(target, own, out=np.zeros(len(target)), where=own > 0)
                sums += np.bincount(slots, tokens * scale[row], minlength=factor.size)
            yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()])], ["sums"])
        return run

    for _ in range(passes if rows.head(1) else 0):
        parts = rows.mapInArrow(weighted(np.outer(lang, topic).ravel()), "sums array<double>").toArrow()["sums"].to_pylist()
        sums = np.sum(parts, axis=0).reshape(shape)
        before = lang, topic
        for _ in range(50):  # settle the two small sides for these source factors
            lang = np.divide(lang_share, sums @ topic, out=np.zeros(shape[0]), where=sums @ topic > 0)
            topic = np.divide(topic_share, lang @ sums, out=np.zeros(shape[1]), where=lang @ sums > 0)
        lang, topic = lang * topic.mean(), topic / max(topic.mean(), 1e-300)
        if max(np.abs(lang / np.maximum(before[0], 1e-300) - 1).max(), np.abs(topic - before[1]).max()) < 1e-6:
            break
    factors = F.lit(np.outer(lang, topic).ravel().tolist() or [0.0]).cast("array<double>")
    factor = lambda cell: F.element_at(factors, cell.slot + 1)
    own = F.aggregate("cells", F.lit(0.0), lambda acc, c: acc + c.tokens * factor(c))
    raked = rows.withColumn("scale", F.coalesce(F.try_divide(F.col("target") / total, own), F.lit(0.0)))
    return raked.select("source", "scale", F.explode("cells").alias("cell")).select(
        "source", "cell.lang", "cell.topic", "cell.tokens", (factor(F.col("cell")) * F.col("scale")).alias("weight"))


def common_scale(cells: DataFrame, kept_share: float) -> float:
    """The factor of all weights with which probabilities, at most one, keep this share of the tokens of cells (tokens, weight)."""
    wanted = kept_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    scale = 0.0
    while True:
        whole = F.col("weight") * scale >= 1
        full, rest, n = cells.agg(F.sum(F.when(whole, F.col("tokens")).otherwise(0.0)),
                                  F.sum(F.when(whole, 0.0).otherwise(F.col("tokens") * F.col("weight"))), F.count_if(whole)).first()
        after = (wanted - full) / rest if rest else scale
        if after <= scale * (1 + 1e-9):  # it only grows, as cells kept whole leave more to the others
            if n:
                logging.getLogger(__name__).warning("%d cells of source, language and topic are kept whole and may miss their targets", n)
            return scale
        scale = after


def unmet_targets(mixed: DataFrame) -> DataFrame:
    """Rows (side, category, target, reached) for each source, language and topic whose share of the sampled tokens stays below its target.

    mixed is a result of mix_sources; shares are expected ones.
    """
    sides = F.array(*(F.struct(F.lit(name).alias("side"), F.col(column).cast("string").alias("category"))
                      for name, column in (("source", "source"), ("lang", "lang"), ("topic", "mix.topic"))))
    tokens = lambda rate: F.sum(F.col("mix.n_tokens") * F.col(f"mix.{rate}"))
    sums = mixed.groupBy(sides.alias("sides")).agg(tokens("wanted").alias("wanted"), tokens("probability").alias("kept"))
    sums = stored(sums.select(F.explode("sides").alias("x"), "wanted", "kept").groupBy("x.side", "x.category").agg(
        F.sum("wanted").alias("wanted"), F.sum("kept").alias("kept")), "shares")
    wanted, kept = sums.where("side = 'source'").agg(F.sum("wanted"), F.sum("kept")).first()
    shares = sums.select("side", "category", (F.col("wanted") / (wanted or 1.0)).alias("target"), (F.col("kept") / (kept or 1.0)).alias("reached"))
    return shares.where("reached < target * (1 - 1e-6)")


def mix_sources(docs: DataFrame, temper: float = TEMPER, seed: int = 0, kept_share: float = KEPT_SHARE) -> DataFrame:
    """docs (doc_id, text, source, lang and any others) with a column mix, and a decision for each row.

    mix holds n_tokens, topic, weight (target over observed share of the document's cell),
    wanted (weights scaled so that the sample holds kept_share of all tokens), probability
    (wanted, but at most one) and sampled. Where wanted exceeds one, the cell is too small for
    its target even when kept whole; unmet_targets sums this up. Targets are the tempered
    token shares of sources, languages and topics. Null sources and languages are
    categories of their own. Texts without words carry no tokens and are never sampled.
    Rows that repeat in id and text share their decision. A column named mix is replaced.
    """
    measured = F.arrow_udf(words_and_topics, "n_tokens long, topic int")
    counted = docs.withColumn("mix", measured(F.coalesce("text", F.lit(""))))
    cells = stored(counted.groupBy("source", "lang", F.col("mix.topic").alias("topic")).agg(F.sum("mix.n_tokens").alias("tokens")), "cells")
    weights = stored(rake(cells, tempered(cells, "source", temper), tempered(cells, "lang", temper), tempered(cells, "topic", temper)), "weights")
    scale = common_scale(weights, kept_share)
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    cell = next(name for name in (f"cell{i}" for i in count()) if name not in docs.columns)
    w = weights.select(F.struct("source", "lang", "topic", "weight").alias(cell))
    same = F.col("source").eqNullSafe(F.col(f"{cell}.source")) & F.col("lang").eqNullSafe(F.col(f"{cell}.lang")) & (F.col("mix.topic") == F.col(f"{cell}.topic"))
    weight = F.when(F.col("mix.n_tokens") > 0, F.coalesce(f"{cell}.weight", F.lit(0.0))).otherwise(0.0)
    wanted = weight * scale
    probability = F.least(wanted, F.lit(1.0))
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return counted.join(w, same, "left").withColumn("mix", F.struct(
        F.col("mix.n_tokens").alias("n_tokens"), F.col("mix.topic").alias("topic"), (weight * total).alias("weight"),
        wanted.alias("wanted"), probability.alias("probability"), (draw < probability).alias("sampled"))).drop(cell)


def documents_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, probability and decision for every document."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mixed.select("doc_id", "source", "lang", "mix.*")
