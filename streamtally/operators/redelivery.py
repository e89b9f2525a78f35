"""How long after its first delivery a record can come again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def redelivery_bounds(deliveries: DataFrame) -> DataFrame:
    """Per partition: its ``records``, how many were ``redelivered``, and the longest delay ``bound_us``.

    ``deliveries`` has one row per delivery: ``partition``, ``offset`` and ``delivered_at``. The
    delay runs from a record's first delivery to its last, in microseconds. Remembering every
    record for ``bound_us`` after its first delivery recognises each repeat in the log.
    """
    records = deliveries.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("times"), (F.unix_micros(F.max("delivered_at")) - F.unix_micros(F.min("delivered_at"))).alias("delay"))
    return records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("times") > 1).alias("redelivered"), F.max("delay").alias("bound_us"))
