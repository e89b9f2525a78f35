"""Word, line and token counts over the name file and the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import word_array
from streamtally.operators import redelivery, sketches, text
from streamtally.operators.ordered import order_bounds
from streamtally.sources.tables import read_table

PREFIX = "N"


def _name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.lines(read_table(spark, data_dir, "name_lines"))


def _records(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return text.distinct_records(read_table(spark, data_dir, "topic_records"), columns)


def _line_bounds(spark: SparkSession, data_dir: str):
    return order_bounds(read_table(spark, data_dir, "name_lines").select("line_no"), "line_no")


def prefix_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_count(text.with_prefix(_name_lines(spark, data_dir), PREFIX))


def prefix_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.line_count(text.with_prefix(_name_lines(spark, data_dir), PREFIX))


def case_folded_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_count(_name_lines(spark, data_dir), lower=True)


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_tokens(_name_lines(spark, data_dir), ["line_no"])


def running_word_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    words = text.word_tokens(text.with_prefix(_name_lines(spark, data_dir), PREFIX), ["line_no"])
    return text.running_count_log(words, "word", ["line_no", "pos"], bounds=_line_bounds(spark, data_dir))


def running_line_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = text.with_prefix(_name_lines(spark, data_dir), PREFIX)
    return text.running_count_log(kept, "line", ["line_no"], bounds=_line_bounds(spark, data_dir))


def topic_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir).select("partition", "offset", "ts", "key", "value")


def space_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _records(spark, data_dir, ["partition", "offset", "value"]).where("value IS NOT NULL")
    return text.space_tokens(recs, ["partition", "offset"])


def topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over all distinct topic records (the batch form of the running count)."""
    recs = _records(spark, data_dir, ["partition", "offset", "value"]).where("value IS NOT NULL")
    return text.word_count(recs, col="value")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.top_k(topic_words(spark, data_dir), 20)


def heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words holding at least 0.1% of all word occurrences, from a small-memory summary."""
    recs = _records(spark, data_dir, ["partition", "offset", "value"]).where("value IS NOT NULL")
    words = recs.select(F.explode(word_array("value")).alias("word"))
    return sketches.heavy_hitters(words, "word", phi=0.001, eps=0.0001)


def word_count_hourly_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _records(spark, data_dir, ["partition", "offset", "ts", "value"]).where("value IS NOT NULL")
    return text.hourly_word_count(recs)


def topic_dedup_state_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition, how long a stream must remember records to recognise every redelivery."""
    return redelivery.redelivery_bounds(read_table(spark, data_dir, "topic_deliveries"))
