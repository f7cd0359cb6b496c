"""Erasure requests handled as a stream.

Requests arrive as files in a folder and are read with the Parquet streaming
source. Each micro-batch is handled like one call of the batch erasure, in
order of (recue_le, demande_id): its audit rows are computed against the raw
table as it stands and written first; then the raw table's touched partitions
are rewritten. Requests whose ``demande_id`` is logged already, by a batch that is
retried or by a stream with another checkpoint, are not logged again (the erasure
is re-applied, which changes nothing the second time), so every request is logged
exactly once. Log ids continue from the greatest id of
the existing log and of the batches already handled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from regflow.operators import privacy
from regflow.register import raw_table
from regflow.register.schemas import (
    AUDIT_LOG_COLUMNS,
    AUDIT_LOG_SCHEMA,
    RAW_PARTITIONS,
    RAW_STORED_SCHEMA,
    REQUEST_SCHEMA,
    SUBJECT_BUCKET,
)
from regflow.sources.tables import append_partitions, finish_rewrites, table_exists
from regflow.streaming.landing import batch_limit

STREAM_AUDIT_SCHEMA = T.StructType(
    [T.StructField("demande_id", T.LongType(), True)]
    + AUDIT_LOG_SCHEMA.fields
    + [T.StructField("message", T.StringType(), True), T.StructField("batch_id", T.LongType(), True)]
)
STREAM_AUDIT_COLUMNS = ["demande_id", *AUDIT_LOG_COLUMNS, "message"]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def read_stream_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    if not table_exists(spark, audit_path):
        return spark.createDataFrame([], STREAM_AUDIT_SCHEMA)
    return spark.read.schema(STREAM_AUDIT_SCHEMA).parquet(audit_path)


def handle_requests(
    spark: SparkSession, requests: DataFrame, batch_id: int, raw_path: str, audit_path: str,
    prior_log: DataFrame, user: str,
) -> None:
    """Audit, then erase, one batch of requests."""
    finish_rewrites(spark, raw_path, RAW_PARTITIONS)
    subjects = privacy.requested_subjects(requests)
    # Only the requested companies' buckets are read (a partition filter).
    buckets = raw_table.buckets_of(subjects, path=raw_path)
    logged = read_stream_audit(spark, audit_path)
    new = requests.join(logged.select("demande_id").distinct(), "demande_id", "left_anti").select(*requests.columns)
    if not new.isEmpty():
        base_row = (
            prior_log.select("log_id").unionByName(logged.select("log_id")).agg(F.max("log_id").alias("m")).first()
        )
        base = int(base_row["m"]) if base_row and base_row["m"] is not None else 0
        scope = raw_table.read_raw_stored(spark, raw_path).where(F.col(SUBJECT_BUCKET).isin(buckets))
        audit = privacy.audit_erasure(scope, new, base, _now(), user)
        append_partitions(audit.withColumn("batch_id", F.lit(batch_id).cast("long")), audit_path, ["batch_id"])
    scope = raw_table.read_raw_stored(spark, raw_path).where(F.col(SUBJECT_BUCKET).isin(buckets))
    listed, together = privacy.sent_if_few(subjects)
    erased = privacy.erase_subjects(scope, listed)
    privacy.rewrite_touched_partitions(erased, raw_path, RAW_PARTITIONS, RAW_STORED_SCHEMA.fieldNames(), together)


def erase_request_stream(
    spark: SparkSession, requests_dir: str, raw_path: str, audit_path: str, prior_log: DataFrame,
    checkpoint: str, user: str = "svc_erasure", max_files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the stream of erasure requests arriving as Parquet files in ``requests_dir``.

    Requests that wait together are handled together, so that the raw table is rewritten once for all of them.
    """
    requests = (
        spark.readStream.schema(REQUEST_SCHEMA)
        .options(**batch_limit(max_files_per_batch))
        .parquet(requests_dir)
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        if not df.isEmpty():
            handle_requests(spark, df, batch_id, raw_path, audit_path, prior_log, user)

    writer = requests.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
