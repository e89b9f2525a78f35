"""Person and location master-file jobs: loading and the eight join variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import ingest, joins
from streamtally.sources.tables import read_table


def _persons(spark: SparkSession, data_dir: str, trim: bool = True) -> DataFrame:
    return ingest.people(read_table(spark, data_dir, "person_lines"), trim=trim)


def _places(spark: SparkSession, data_dir: str, trim: bool = True) -> DataFrame:
    return ingest.places(read_table(spark, data_dir, "location_lines"), trim=trim)


def ingest_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return _persons(spark, data_dir)


def ingest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return _places(spark, data_dir)


def _joined(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    return joins.join_people_places(_persons(spark, data_dir), _places(spark, data_dir), how)


def _filled(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    p, l = _persons(spark, data_dir, trim=False), _places(spark, data_dir, trim=False)
    if how == "inner":
        return joins.join_people_places(p, l, "inner")
    return joins.join_people_places_filled(p, l, how)


def people_places_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(spark, data_dir, "inner")


def people_places_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(spark, data_dir, "left")


def people_places_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(spark, data_dir, "right")


def people_places_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(spark, data_dir, "full")


def people_places_inner_join_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filled(spark, data_dir, "inner")


def people_places_left_join_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filled(spark, data_dir, "left")


def people_places_right_join_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filled(spark, data_dir, "right")


def people_places_full_join_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filled(spark, data_dir, "full")
