"""Equi-joins of the person and location master files on ``id``.

Two conventions exist. The current jobs project the person-side id and leave
missing values null. The legacy jobs fill a missing side with the text
``'NULL'`` and take the id from whichever side exists (left: the person,
right: the location). No input is deduplicated, so repeated ids multiply.
The planner picks the algorithm: broadcast hash when a side is small, sort-merge
otherwise. Spark splits hot ids in inner, left, right and anti joins but not in full
ones, so a full join is built as a left join and the locations that it leaves out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_TEXT = "NULL"


def _sides(persons: DataFrame, places: DataFrame) -> tuple[DataFrame, DataFrame]:
    p = persons.select(F.col("id").alias("p_id"), "name")
    l = places.select(F.col("id").alias("l_id"), "state")
    return p, l


def _joined(persons: DataFrame, places: DataFrame, how: str) -> DataFrame:
    p, l = _sides(persons, places)
    if how != "full":
        return p.join(l, p["p_id"] == l["l_id"], how)
    ids = persons.select(F.col("id").alias("known")).distinct()
    alone = l.join(ids, l["l_id"] == ids["known"], "left_anti")
    return p.join(l, p["p_id"] == l["l_id"], "left").unionByName(alone, allowMissingColumns=True)


def join_people_places(persons: DataFrame, places: DataFrame, how: str = "inner") -> DataFrame:
    """``(id, name, state)`` with the person-side id; ``how`` is inner, left, right or full."""
    return _joined(persons, places, how).select(F.col("p_id").alias("id"), "name", "state")


def join_people_places_filled(persons: DataFrame, places: DataFrame, how: str = "inner") -> DataFrame:
    """Legacy form: the id of whichever side exists and ``'NULL'`` for a missing label."""
    return _joined(persons, places, how).select(
        F.coalesce("p_id", "l_id").alias("id"),
        F.when(F.col("p_id").isNull(), F.lit(NULL_TEXT)).otherwise(F.col("name")).alias("name"),
        F.when(F.col("l_id").isNull(), F.lit(NULL_TEXT)).otherwise(F.col("state")).alias("state"),
    )
