"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles.

Every shingle is a Poisson process whose rate is its weight; each arrival falls on a random
register, and a register keeps the shingle that reaches it first. Two documents agree on a register with the
probability Jaccard similarity of their weighted shingles; with equal weights that is the Jaccard similarity
of the sets. Registers are compared in bands, and every candidate pair is verified on its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from regflow.llm.components import connected
from regflow.llm.corpus import texts_of
from regflow.llm.hashing import mix, slices, span_hashes, word_hashes
from regflow.llm.rare_shingles import pairs_between_classes
from regflow.operators.membership import probably_listed
from regflow.workspace import new_workspace

SHINGLE, SIMILARITY = 5, 0.8
#: Two texts of similarity 0.8 share at least one of the bands in 99,997 of 100,000 cases.
BANDS, ROWS = 20, 4
SKETCH_SCHEMA, SET_SCHEMA = "doc_id long, content long, bands array<long>", "doc_id long, shingles binary"


def shingles(texts: Sequence[str | None], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, the text each belongs to, and how often it has them.

    A text of fewer words is one shingle; one without words has none.
    """
    words, firsts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    ends = np.minimum(np.arange(len(words)) + size, firsts[1:][owner])
    starts = np.flatnonzero((ends - np.arange(len(words)) == size) | (np.arange(len(words)) == firsts[:-1][owner]))
    hashes, owner = span_hashes(words, starts, ends[starts]), owner[starts]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return hashes[at], owner[at], np.diff(at, append=len(hashes))


def registers(elements: np.ndarray, owner: np.ndarray, weights: np.ndarray, n: int, size: int) -> np.ndarray:
    """ProbMinHash signatures of ``n`` documents. An element stops once its next arrival is later than all registers."""
    times, kept = np.full(n * size, np.inf), np.zeros(n * size, dtype=np.uint64)
    now, k = np.zeros(len(elements)), 0
    while len(elements):
        k += 1
        draw = mix(elements + np.uint64(k * 0xA24BAED4963EE407 % 2**64))
        now = now - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weights
        at = owner * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(times, at, now)
        first = times[at] == now
        kept[at[first]] = elements[first]
        active = now < times.reshape(n, size).max(axis=1)[owner]
        elements, owner, weights, now = elements[active], owner[active], weights[active], now[active]
    return kept.reshape(n, size)


def sketches(docs: DataFrame, counted: bool) -> DataFrame:
    """Per document: a hash of its shingle set, and one hash for each band."""
    factors = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"]):
                rows = batch.iloc[part]
                found, owner, counts = shingles(rows["text"].tolist())
                kept = registers(found, owner, counts if counted else np.ones(len(found)), len(rows), BANDS * ROWS)
                bands = mix((kept.reshape(-1, BANDS, ROWS) * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                cut = np.searchsorted(owner, np.arange(len(rows) + 1))
                whole = span_hashes(found ^ counts.astype(np.uint64) if counted else found, cut[:-1], cut[1:]) if len(found) else np.zeros(len(rows), np.uint64)
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].to_numpy(), "content": whole.view(np.int64),
                    "bands": [b if s else None for b, s in zip(bands.view(np.int64), np.diff(cut) > 0)],
                })

    return texts_of(docs).mapInPandas(sketch, SKETCH_SCHEMA)


def shingle_sets(docs: DataFrame, counted: bool) -> DataFrame:
    """Per document its shingles as sorted 32-bit hashes. With ``counted`` each occurrence is an entry of its own, so that comparing sets compares weights."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"]):
                rows = batch.iloc[part]
                entries, owner, counts = shingles(rows["text"].tolist())
                if counted:
                    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                    entries, owner = np.repeat(entries, counts), np.repeat(owner, counts)
                    entries = np.where(nth > 0, mix(entries + nth.astype(np.uint64)), entries)
                    entries = entries[np.lexsort((entries, owner))]
                cut = np.searchsorted(owner, np.arange(len(rows) + 1))
                short = (entries >> np.uint64(32)).astype("<u4")  # in order, as the hashes are
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "shingles": [short[i:j].tobytes() for i, j in zip(cut, cut[1:])]})

    return texts_of(docs).mapInPandas(collect, SET_SCHEMA)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in ``ids``, and a few others, without sending any text over the network."""
    key = F.xxhash64(F.col("doc_id").cast("long"))
    return probably_listed(texts_of(docs), key, ids.select(key))


@F.pandas_udf(DoubleType())
def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of common entries of two sorted sets of 32-bit numbers."""
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
        both = len(np.intersect1d(x, y))
        out.append(both / (len(x) + len(y) - both))
    return pd.Series(out)


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, counted: bool = False) -> DataFrame:
    """``doc_id, class_id``: the smallest id among the documents that each is linked to, directly or through others.

    Documents are linked if their sets of five-word shingles have a Jaccard similarity of at least ``similarity``.
    With ``counted``, shingles are weighted by their number: the similarity is the sum of the smaller weights over that of the larger
    ones. Documents without words are copies of nothing, and rows with one id are taken as one document. Documents with equal
    shingles are one text from the start.

    In each bucket, one text is compared with all others. That brings large classes together cheaply. Pairs of
    different classes that share a bucket but were not compared are then found by their rare shingles, all of them.
    Only documents that share a bucket are compared, so ``docs`` is read a second time for their shingles.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "near-copies")

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    every = store(sketches(docs, counted), "sketches")
    texts = store(every.where("bands is not null").groupBy("content").agg(F.min(F.struct("doc_id", "bands")).alias("first")).select(
        "content", F.col("first.doc_id").alias("doc"), "first.bands"), "texts")
    banded = texts.select("doc", F.explode("bands").alias("bucket"))
    centres = store(banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min_by("doc", F.xxhash64("doc", "bucket")).alias("centre")).where("n > 1"), "centres")
    buckets = store(banded.join(centres, "bucket"), "buckets")
    compared = store(shingle_sets(with_ids(docs, buckets.select(F.col("doc").alias("doc_id")).distinct()), counted), "compared")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        side = lambda name: compared.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_shingles"))
        return store(pairs.join(side("a"), "a").join(side("b"), "b").where(jaccard("a_shingles", "b_shingles") >= similarity).select("a", "b"), name)

    stars = store(buckets.where("doc != centre").select(F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")).distinct(), "stars")
    labels = store(connected(linked(stars, "links"), f"{folder}/classes"), "labels").withColumnRenamed("node", "doc")

    # A bucket of two texts has been compared in full.
    own = buckets.where("n > 2").select("bucket", "doc").join(labels, "doc", "left").withColumn("label", F.coalesce("label", "doc"))
    mixed = own.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("bucket")
    crowd = store(own.join(mixed, "bucket").select("doc", "label").distinct().join(compared.withColumnRenamed("doc_id", "doc"), "doc"), "crowd")
    if not crowd.isEmpty():
        left = linked(pairs_between_classes(crowd, similarity, f"{folder}/rare").join(stars, ["a", "b"], "left_anti"), "links-left")
        # Classes are the nodes now, so what is already together is not gone through again.
        named = lambda side: crowd.select(F.col("doc").alias(side), F.col("label").alias(f"{side}_label"))
        joined = left.join(named("a"), "a").join(named("b"), "b").select(F.col("a_label").alias("a"), F.col("b_label").alias("b")).distinct()
        merged = connected(joined, f"{folder}/merged").select(F.col("node").alias("label"), F.col("label").alias("top"))
        everyone = labels.union(merged.select(F.col("label").alias("doc"), "label").join(labels, "doc", "left_anti"))
        labels = store(everyone.join(merged, "label", "left").select("doc", F.coalesce("top", "label").alias("label")), "all-labels")
    named = store(texts.select("content", "doc").join(labels, "doc", "left").select("content", F.coalesce("label", "doc").alias("doc")), "named")
    return every.select("doc_id", F.when(F.col("bands").isNotNull(), F.col("content")).alias("content")).join(named, "content", "left").select(
        "doc_id", F.coalesce("doc", "doc_id").alias("class_id"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
