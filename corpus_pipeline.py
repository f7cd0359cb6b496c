"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those that it keeps, with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.llm import classifier, mixing, near_copies, packing, repeats
from regflow.operators.sequence import with_row_number
from regflow.workspace import new_workspace


def accept_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the folder's ``labels``, rejects."""
    weights = classifier.fit_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(classifier.scorer(spark, weights)("text") >= classifier.ACCEPTED)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Give rows without an id, and all but one row of a repeated id, new ids above the largest. Other rows keep theirs."""
    if docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("doc_id is null or n > 1").isEmpty():
        return docs
    folder = new_workspace(docs.sparkSession, "own-ids")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = docs.sparkSession.read.parquet(f"{folder}/rows")
    keepers = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min("_row").alias("_row")).select("_row")
    largest = rows.agg(F.max("doc_id")).first()[0] or 0
    others = with_row_number(rows.join(keepers, "_row", "left_anti"), ["_row"], "_own", largest).withColumn("doc_id", F.col("_own").cast("long"))
    return rows.join(keepers, "_row", "left_semi").select(docs.columns).union(others.select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies. Ids are unique from here on, and never null."""
    docs = with_own_ids(docs)
    copies = near_copies.near_copies(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages out of texts that stand in an earlier document or place. No document goes."""
    kept = repeats.without_repeats(docs).select("doc_id", F.col("kept").alias("text"), F.char_length("kept").cast("long").alias("n_chars"))
    return docs.drop("text", "n_chars").join(kept, "doc_id").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that sources reach their target sizes. A document taken twice is two rows."""
    mixed = mixing.mix(mixing.with_sizes(docs), weights=[5, 2, 1]).where("taken > 0")
    copies = mixed.select("doc_id", (F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    return docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4096."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("quality classifier", accept_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each stage's result is stored before the next one starts."""
    folder = new_workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
