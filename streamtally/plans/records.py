"""Integer routing, keyed blocks and monthly profit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import field, split_fields
from streamtally.operators import blocks, ingest, routing, sales
from streamtally.operators.ordered import order_bounds
from streamtally.sources.tables import read_table


def _seq_bounds(spark: SparkSession, data_dir: str, table: str):
    """Range of ``seq`` read from the stored table (one column of Parquet)."""
    return order_bounds(read_table(spark, data_dir, table).select("seq"), "seq")


def number_parity_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.parity_route(read_table(spark, data_dir, "number_lines"))


def number_split_select(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.split_select(read_table(spark, data_dir, "number_lines"))


def ingest_keyed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.keyed_values(read_table(spark, data_dir, "keyed_value_lines"))


def keyed_block_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.block_sums(ingest_keyed_values(spark, data_dir), bounds=_seq_bounds(spark, data_dir, "keyed_value_lines"))


def keyed_block_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.block_reduce(ingest_keyed_values(spark, data_dir), bounds=_seq_bounds(spark, data_dir, "keyed_value_lines"))


def keyed_block_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.block_collect(ingest_keyed_values(spark, data_dir), bounds=_seq_bounds(spark, data_dir, "keyed_value_lines"))


def ingest_profit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.profit_records(read_table(spark, data_dir, "profit_lines"))


def monthly_profit_every_fifth(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.every_nth_totals(ingest_profit_records(spark, data_dir), bounds=_seq_bounds(spark, data_dir, "profit_lines"))


def monthly_profit_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_average(ingest_profit_records(spark, data_dir))


def category_profit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per calendar month and category beside the same month a year earlier."""
    parsed = ingest.parse_profit_records(read_table(spark, data_dir, "profit_lines")).where(F.col("reason").isNull())
    date = field(split_fields("line"), 1)
    day = F.when(date.rlike("^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), F.try_to_timestamp(date, F.lit("dd-MM-yyyy"))).cast("date")
    return sales.category_totals_by_month(parsed.select(day.alias("day"), "category", "profit"))
