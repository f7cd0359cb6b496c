"""Distributed row numbering in a total order.

A global ``row_number()`` window without ``partitionBy`` moves every row into
one task. Instead the rows are range-partitioned on the order, sorted within
each partition, and numbered locally; one small aggregate gives each
partition's starting offset (one row per partition, so its size is bounded by
the partition count and it is safe to broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str, offset: Column | int = 0
) -> DataFrame:
    """Add ``name`` = ``offset`` + 1-based rank of each row in ``order`` (a total order).

    The ordered rows are checkpointed to the shared checkpoint folder so that the
    count and the numbering see the same partitions, even after an executor loss.
    """
    from regflow.workspace import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # No explicit partition count: adaptive execution may coalesce the range partitions,
    # and it only merges neighbours, so the partition order stays the global order.
    ordered = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"),
    )
    off = offset if isinstance(offset, Column) else F.lit(offset)
    numbered = ordered.join(F.broadcast(starts), "_pid", "left").withColumn(
        name, (off + F.coalesce(F.col("_start"), F.lit(0)) + F.col("_local") + 1).cast("long")
    )
    return numbered.drop("_mid", "_pid", "_local", "_start")
