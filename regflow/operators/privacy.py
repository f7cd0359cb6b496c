"""Erasure of personal data, its audit trail, and access to a subject's rows.

Erasure is generic over the key, status and replaced columns, so the same rule
applies to the raw table and to the fact. Requested subjects are joined, never
collected: the distinct subject list is broadcast only when its size is checked
to be small, otherwise the join shuffles on the key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.functions.columns import (
    ERASED,
    outcome_comment,
    outcome_message,
    outcome_status,
    timestamp_ntz,
)
from regflow.operators.sequence import with_row_number

OPTED_OUT = "P"
RAW_REPLACEMENTS = {"CODE_POSTAL": ERASED, "DENOMINATION_UNITE_LEGALE": ERASED}
FACT_REPLACEMENTS = {"code_postal": ERASED, "denomination": ERASED}
ERASURE_ACTION = "ANONYMISATION"
#: A list of this many subjects takes some 50 MB in each executor.
SENT_SUBJECTS = 500_000


def requested_subjects(requests: DataFrame, subject: str = "siren") -> DataFrame:
    """Distinct non-NULL subjects of a request table, as column ``_subject``."""
    return requests.where(F.col(subject).isNotNull()).select(F.col(subject).alias("_subject")).distinct()


def sent_if_few(subjects: DataFrame) -> tuple[DataFrame, bool]:
    """``subjects``, to be sent to every task if they are few, and whether they are.

    Marking the rows of a stored table then moves none of them, so the rows of each partition stay together.
    """
    few = subjects.limit(SENT_SUBJECTS + 1).count() <= SENT_SUBJECTS
    return (F.broadcast(subjects) if few else subjects), few


def erasable(status: str, include_null_status: bool = False) -> Column:
    """Rows an erasure changes: a status that is neither NULL nor already opted out.

    ``include_null_status`` also erases rows whose status is NULL (by default they are
    left alone, so hollow rows keep whatever they hold).
    """
    if include_null_status:
        return F.col(status).isNull() | (F.col(status) != OPTED_OUT)
    return F.col(status).isNotNull() & (F.col(status) != OPTED_OUT)


def mark_requested(df: DataFrame, subjects: DataFrame, key: str) -> DataFrame:
    """``df`` with a boolean ``_requested``; one output row per input row."""
    side = subjects.select("_subject").withColumn("_hit", F.lit(True))
    return df.join(side, df[key] == side["_subject"], "left").drop("_subject").withColumn(
        "_requested", F.coalesce(F.col("_hit"), F.lit(False))
    ).drop("_hit")


def erase_subjects(
    df: DataFrame,
    subjects: DataFrame,
    key: str = "SIREN",
    status: str = "STATUT_DIFFUSION",
    replacements: Mapping[str, str] = RAW_REPLACEMENTS,
    include_null_status: bool = False,
) -> DataFrame:
    """Apply the erasure rule: on requested rows whose status is not NULL and not 'P',
    replace the personal columns and set the status to 'P'. Other rows are unchanged.

    Idempotent: erased rows have status 'P' and are left alone by a second pass.
    Adds ``_changed`` (true on rows this pass changes); callers drop it before writing.
    ``replacements`` may name more columns (for example every tagged personal column).
    """
    marked = mark_requested(df, subjects, key)
    hit = F.col("_requested") & erasable(status, include_null_status)
    out = []
    for c in df.columns:
        if c in replacements:
            out.append(F.when(hit, F.lit(replacements[c])).otherwise(F.col(c)).alias(c))
        elif c == status:
            out.append(F.when(hit, F.lit(OPTED_OUT)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return marked.select(*out, hit.alias("_changed"))


def rewrite_touched_partitions(
    erased: DataFrame, path: str, partition_cols: str | Sequence[str], columns: Sequence[str], together: bool = False
) -> None:
    """Rewrite only the partitions of the table at ``path`` holding rows an erasure changed.

    ``erased`` is the output of ``erase_subjects`` over (a partition-pruned part of)
    that table. The touched partitions are one row per partition, a set bounded by
    the table's partition count, so broadcasting them is safe. With ``together``,
    the rows were erased where they are stored (see ``sent_if_few``), and none is shuffled.
    """
    from regflow.sources.tables import rewrite_partitions

    parts = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    touched = erased.where("_changed").select(*parts).distinct()
    rewritten = erased.join(F.broadcast(touched), parts, "left_semi").select(*columns)
    rewrite_partitions(rewritten, path, parts, together)


def changed_rows_per_subject(
    df: DataFrame, subjects: DataFrame, key: str = "SIREN", status: str = "STATUT_DIFFUSION"
) -> DataFrame:
    """Rows an erasure of each subject would change: (``_subject``, ``_changed``)."""
    side = subjects
    hits = df.where(erasable(status)).join(side, df[key] == side["_subject"], "inner")
    return hits.groupBy("_subject").agg(F.count(F.lit(1)).alias("_changed"))


def audit_erasure(
    df: DataFrame,
    requests: DataFrame,
    previous_max_log_id: int,
    now: dt.datetime,
    user: str,
    key: str = "SIREN",
    status: str = "STATUT_DIFFUSION",
) -> DataFrame:
    """One audit row per request, as if requests were applied one at a time in order of
    (recue_le, demande_id): the first request of a subject gets the rows it changes,
    later ones and NULL subjects get 0. Log ids continue ``previous_max_log_id``.
    """
    subjects = requested_subjects(requests)
    counts = changed_rows_per_subject(df, subjects, key, status)
    # Requests that name no company are dealt by their own id, so that they don't gather in one task.
    unnamed = F.when(F.col("siren").isNull(), F.col("demande_id"))
    order = Window.partitionBy("siren", unnamed).orderBy("recue_le", "demande_id")
    firsts = requests.withColumn(
        "_first", F.when(F.col("siren").isNotNull(), F.row_number().over(order) == 1)
    )
    numbered = with_row_number(firsts, ["recue_le", "demande_id"], "log_id", previous_max_log_id)
    joined = numbered.join(counts, numbered["siren"] == counts["_subject"], "left")
    n = F.when(F.col("_first"), F.coalesce(F.col("_changed"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    return audit_rows(joined.withColumn("nb_lignes_modifiees", n), now, user)


def audit_rows(df: DataFrame, now: dt.datetime | Column, user: str) -> DataFrame:
    """Audit columns (plus the request id and message) from requests with their counts."""
    when = now if isinstance(now, Column) else timestamp_ntz(now)
    n = F.col("nb_lignes_modifiees")
    return df.select(
        "demande_id",
        F.col("log_id").cast("long").alias("log_id"),
        F.lit(ERASURE_ACTION).alias("action"),
        F.col("siren").alias("siren_concerne"),
        n.alias("nb_lignes_modifiees"),
        "motif",
        "demandeur",
        F.lit(user).alias("effectue_par"),
        when.alias("effectue_le"),
        outcome_status(n).alias("statut"),
        outcome_comment(n).alias("commentaire"),
        outcome_message(n, F.col("siren")).alias("message"),
    )


def subject_access(
    df: DataFrame, subjects: DataFrame, key: str = "SIREN", cols: Sequence[str] | None = None
) -> DataFrame:
    """All rows of the requested subjects, across all months; each subject's rows once."""
    side = subjects
    rows = df.join(side, df[key] == side["_subject"], "left_semi")
    return rows.select(*(cols or df.columns))


def verify_erasure(
    df: DataFrame,
    subjects: DataFrame,
    key: str = "SIREN",
    status: str = "STATUT_DIFFUSION",
    replaced: Sequence[str] = ("CODE_POSTAL", "DENOMINATION_UNITE_LEGALE"),
) -> DataFrame:
    """Per requested subject: its rows, rows fully erased, rows still in clear (0 when absent)."""
    side = subjects
    erased = (F.col(status) == OPTED_OUT)
    for c in replaced:
        erased = erased & (F.col(c) == ERASED)
    in_clear = F.col(status).isNull() | (F.col(status) != OPTED_OUT)
    counts = (
        df.join(side, df[key] == side["_subject"], "inner")
        .groupBy("_subject")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(erased, 1)).alias("erased_rows"),
            F.count(F.when(in_clear, 1)).alias("in_clear_rows"),
        )
    )
    out = subjects.join(counts, "_subject", "left")
    return out.select(
        F.col("_subject").alias("siren"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "erased_rows", "in_clear_rows")],
    )


def mask_opted_out(
    df: DataFrame,
    status: str = "statut_diffusion",
    cols: Sequence[str] = ("denomination", "code_postal", "commune", "code_commune"),
) -> DataFrame:
    """NULL the given columns where the status is exactly 'P'; idempotent."""
    masked = set(cols)
    return df.select(*[
        F.when(F.col(status) == OPTED_OUT, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in masked else F.col(c)
        for c in df.columns
    ])


def audit_trail(log: DataFrame) -> DataFrame:
    """The audit log, newest first."""
    return log.orderBy(F.col("effectue_le").desc(), F.col("log_id").desc())
