"""Count-based per-key rules for streams: blocks, every-n-th totals, running counts.

These rules depend on how many records a key had before, so a small table of totals per
key is carried from micro-batch to micro-batch (``tables.start_table_maintenance``). The rows
of a micro-batch are numbered in parallel by the same skew-safe scan as in the table form,
then shifted by what the totals say. No task holds a key's whole backlog, so a single key or
twelve months use as many tasks as the rows need.

Every micro-batch's results go to their own folder of ``out_dir``. Read them with
``committed.read_committed``, which shows a micro-batch once its checkpoint committed it.
Across micro-batches the feed arrives in the order of its first order column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators.blocks import BLOCK_SIZE, numbered_blocks
from streamtally.operators.ordered import keyed_row_number
from streamtally.operators.sales import TRIGGER_EVERY, every_nth_totals, monthly_firsts
from streamtally.streaming.tables import start_table_maintenance


def block_step(size: int = BLOCK_SIZE, collect: bool = False):
    """From ``(key, done, pending)`` per key and new ``(seq, key, val)`` rows to the next totals and the blocks completed.

    ``pending`` holds the fewer than ``size`` values after a key's last complete block.
    """
    def step(current: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = batch.select("key", "seq", "val")
        if current is not None:
            rows = rows.unionByName(current.select("key", F.inline("pending")))
        groups = numbered_blocks(rows, size).groupBy("key", "block").agg(F.sort_array(F.collect_list(F.struct("seq", "val"))).alias("items"))
        full = F.size("items") == size
        totals = groups.groupBy("key").agg(F.count_if(full).alias("done"), F.max(F.when(~full, F.col("items"))).alias("pending"))
        blocks = groups.where(full)
        if current is not None:
            totals = totals.unionByName(current.withColumn("pending", F.lit(None).cast(current.schema["pending"].dataType)))
            blocks = blocks.join(current.select("key", "done"), "key", "left").withColumn("block", F.col("block") + F.coalesce("done", F.lit(0)))
        values = F.transform("items", lambda item: item.val)
        text = [F.array_join(F.transform(values, lambda v: F.concat(F.lit(" "), v.cast("string"))), "").alias("values_text")] if collect else []
        summed = F.aggregate(values, F.lit(0).cast("long"), lambda total, v: total + v).alias("block_sum")
        return (totals.groupBy("key").agg(F.sum("done").alias("done"), F.coalesce(F.max("pending"), F.expr("array()")).alias("pending")),
                blocks.select("key", "block", *text, summed))
    return step


def every_nth_step(every: int = TRIGGER_EVERY):
    """From the totals of each month and new sales records to the next totals and the rows at every ``every``-th record."""
    def step(current: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        totals = monthly_firsts(batch)
        if current is not None:
            totals = totals.unionByName(current).groupBy("month").agg(
                F.min("first").alias("first"), F.sum("record_count").alias("record_count"), F.sum("profit_total").alias("profit_total"))
        return totals, every_nth_totals(batch, every, earlier=current)
    return step


def running_count_step(key: str, order_cols: list[str]):
    """From the count of each key and new rows to the next counts and every row with its running number ``running_n``."""
    def step(current: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        rows = keyed_row_number(batch.select(*order_cols, key), [key], order_cols, "running_n")
        if current is not None:
            counts = counts.unionByName(current).groupBy(key).agg(F.sum("n").alias("n"))
            rows = rows.join(current, key, "left").withColumn("running_n", F.col("running_n") + F.coalesce("n", F.lit(0)))
        return counts, rows.select(*order_cols, key, "running_n")
    return step


def start_block_stream(rows: DataFrame, out_dir: str, totals_dir: str, checkpoint_dir: str, size: int = BLOCK_SIZE, collect: bool = False, **run) -> StreamingQuery:
    """Per key, one row per completed block of ``size`` values in ``seq`` order.

    ``rows`` is a stream of ``(seq, key, val)``. With ``collect`` each row also carries the
    block's values as text, each preceded by one space. ``run`` is passed on to
    ``start_table_maintenance``.
    """
    return start_table_maintenance(rows, block_step(size, collect), "key", totals_dir, checkpoint_dir, out_dir=out_dir, **run)


def start_every_nth_stream(records: DataFrame, out_dir: str, totals_dir: str, checkpoint_dir: str, every: int = TRIGGER_EVERY, **run) -> StreamingQuery:
    """Per month, cumulative profit and count at every ``every``-th record of a stream of sales records with ``seq``."""
    return start_table_maintenance(records, every_nth_step(every), "month", totals_dir, checkpoint_dir, out_dir=out_dir, **run)


def start_running_count_log(rows: DataFrame, key: str, order_cols: list[str], out_dir: str, totals_dir: str, checkpoint_dir: str, **run) -> StreamingQuery:
    """One row per streamed row with the number of rows of the same ``key`` so far, by ``order_cols``."""
    return start_table_maintenance(rows, running_count_step(key, order_cols), key, totals_dir, checkpoint_dir, out_dir=out_dir, **run)
