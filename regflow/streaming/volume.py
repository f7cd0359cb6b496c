"""Streaming volume monitor: after each delivery, the volume measures of raw so far.

Deliveries that wait together share a micro-batch, which computes the measures of its own deliveries (one small
aggregation per file, partial counts combined map-side) and stores them per
delivery; running totals are then formed over the per-delivery table, in file
name order, which is the order deliveries arrive in (names carry the delivery
month and batch). The per-delivery table has one row per delivery file. Both
tables are keyed by file name and written with partition overwrite, so a
retried or restarted batch emits the same rows again rather than new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regflow.functions.columns import rounded_percent
from regflow.register import models
from regflow.register.schemas import RAW_SCHEMA
from regflow.sources.ingest import load_files_skip_errors
from regflow.sources.tables import overwrite_partitions, table_exists
from regflow.streaming.landing import landing_paths, record_skipped

MEASURES = ["total_rows", "rows_actifs", "rows_fermes", "rows_statut_p", "_nd_code_postal"]
OUTPUT_COLUMNS = ["fichier", "total_rows", "rows_actifs", "rows_fermes", "rows_statut_p", "pct_nd_code_postal"]


def delivery_measures(rows: DataFrame) -> DataFrame:
    """Volume measures per delivery file (``fichier``), with zeros rather than NULLs."""
    measures = models.volume_measures(rows)
    return rows.groupBy(F.col("FICHIER").alias("fichier")).agg(*measures).select(
        "fichier", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in MEASURES]
    )


def running_totals(per_delivery: DataFrame) -> DataFrame:
    """Cumulative measures in delivery order; measures are NULL while no row has arrived.

    The input has one row per delivery file, so its ordered window is bounded by
    the number of deliveries.
    """
    w = Window.orderBy("fichier").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_delivery.select("fichier", *[F.sum(m).over(w).alias(m) for m in MEASURES])
    some = F.col("total_rows") > 0
    return cum.select(
        "fichier",
        F.col("total_rows").cast("long").alias("total_rows"),
        *[F.when(some, F.col(m)).cast("long").alias(m) for m in ("rows_actifs", "rows_fermes", "rows_statut_p")],
        rounded_percent("_nd_code_postal", "total_rows").alias("pct_nd_code_postal"),
    )


def monitor_deliveries(
    spark: SparkSession, landing_dir: str, partials_path: str, output_path: str, checkpoint: str,
    available_now: bool = True, skipped_path: str | None = None,
) -> StreamingQuery:
    """Start the monitor; each delivery's row is written once, also across restarts.

    Files that can't be read have no row; they are listed in ``skipped_path`` (by default beside the output).
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in df.collect())
        if not paths:
            return
        loaded = load_files_skip_errors(spark, paths, RAW_SCHEMA)
        record_skipped(spark, loaded.unreadable, skipped_path or f"{output_path}_skipped", batch_id)
        if loaded.accepted is None:
            return
        parts = delivery_measures(loaded.accepted)
        overwrite_partitions(parts, partials_path, ["fichier"])
        new = [r.fichier for r in parts.select("fichier").collect()]
        totals = running_totals(spark.read.parquet(partials_path)).where(F.col("fichier").isin(new))
        overwrite_partitions(totals.checkpoint(eager=True), output_path, ["fichier"])

    return (
        landing_paths(spark, landing_dir)
        .writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    ) if available_now else (
        landing_paths(spark, landing_dir)
        .writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_monitor(spark: SparkSession, output_path: str) -> DataFrame:
    if not table_exists(spark, output_path):
        return spark.createDataFrame(
            [], "fichier string, total_rows long, rows_actifs long, rows_fermes long, "
                "rows_statut_p long, pct_nd_code_postal double"
        )
    return spark.read.parquet(output_path).select(*OUTPUT_COLUMNS)
