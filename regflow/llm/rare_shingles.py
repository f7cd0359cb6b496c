"""All similar pairs of sets, without comparing every set with every other.

Put the entries of all sets in one order, rare ones first. Two sets that share enough entries then have one in common
near the front of both, so sets are joined on their first entries only. Entries that a whole family of texts shares are
frequent and stand further back, where they no longer make pairs. The order changes how many pairs must be verified,
never which ones are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are counted together by their last bits, so that the counts have one size whatever the corpus.
CELLS = 1 << 20
FRONT_SCHEMA = "doc long, label long, size int, entry int, rest int"
#: Keeps rounding from excluding a pair that is exactly as similar as asked for.
SLACK = 1e-6
#: Bits of the summary by which two sets are compared before they are verified.
PARITY_BITS = 512


def frequencies(sets: DataFrame) -> np.ndarray:
    """About how many sets have an entry, by the entry's cell."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["shingles"]), "<u4") % CELLS, minlength=CELLS)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells.astype(np.int32), "n": total[cells]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # a million rows would be heavy on the driver, the same numbers as bytes are not
            yield pd.DataFrame({"cells": [batch["cell"].to_numpy("<i4").tobytes()], "counts": [batch["n"].to_numpy("<i8").tobytes()]})

    out = np.zeros(CELLS, dtype=np.int64)
    found = sets.select("shingles").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    for r in found.mapInPandas(pack, "cells binary, counts binary").collect():
        out[np.frombuffer(r.cells, "<i4")] = np.frombuffer(r.counts, "<i8")
    return out


def fronts(sets: DataFrame, similarity: float) -> DataFrame:
    """The first entries of each set, and how many entries are left from each on (``rest``, itself included)."""
    common = sets.sparkSession.sparkContext.broadcast(frequencies(sets))

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, front, rests = [], [], []
            for entries in batch["shingles"]:
                entries = np.unique(np.frombuffer(entries, "<u4"))
                rest = np.arange(len(entries), 0, -1, dtype=np.int32)
                rests.append(rest[rest >= similarity * len(entries) - SLACK])
                front.append(entries[np.lexsort((entries, common.value[entries % CELLS]))[: len(rests[-1])]])
                sizes.append(len(entries))
            if sizes:
                of = np.repeat(np.arange(len(batch)), [len(r) for r in rests])
                yield pd.DataFrame({
                    "doc": batch["doc"].to_numpy()[of], "label": batch["label"].to_numpy()[of], "size": np.array(sizes, np.int32)[of],
                    "entry": np.concatenate(front).astype("<u4").view(np.int32), "rest": np.concatenate(rests)})

    return sets.select("doc", "label", "shingles").mapInPandas(first, FRONT_SCHEMA)


def parities(sets: DataFrame) -> DataFrame:
    """Per set (``doc``) a summary ``bits``: each bit tells whether the number of entries that fall on it is odd.

    An entry that only one of two sets has changes one bit, so the summaries differ in no more bits than the sets in entries.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            odd = [np.bincount(np.unique(np.frombuffer(entries, "<u4")) % PARITY_BITS, minlength=PARITY_BITS) % 2 for entries in batch["shingles"]]
            yield pd.DataFrame({"doc": batch["doc"], "bits": [np.packbits(o.astype(np.uint8)).view(np.int64) for o in odd]})

    return sets.select("doc", "shingles").mapInPandas(summarize, "doc long, bits array<long>")


def pairs_between_classes(sets: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Pairs ``a < b`` to verify: every pair of sets (``doc, label, shingles``) with different labels that can reach ``similarity``.

    With ``n`` common entries of ``size`` and ``size'``, similarity s needs n (1 + s) >= s (size + size'). At the first
    common entry n is at most the rest of either set. So the smaller set has that entry further in front (``early``).
    Members of the class that most sets with an entry belong to are never paired with each other.
    Entries that the same sets have (``group``) lead to the same pairs, so they are joined once, as far in front as any of them.
    Texts of one template share many entries without being similar; pairs whose summaries (``parities``) differ too much are left out.
    """
    spark = sets.sparkSession
    fronts(sets, similarity).write.parquet(f"{folder}/fronts")
    rows = spark.read.parquet(f"{folder}/fronts")
    early = F.col("rest") * (1 + similarity) >= 2 * similarity * F.col("size") - SLACK
    classes = rows.groupBy("entry", "label").agg(
        F.count(F.lit(1)).alias("n"), F.max(early).alias("early"), F.bit_xor(F.xxhash64("doc")).alias("docs"))
    entries = classes.groupBy("entry").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.count(F.lit(1)).alias("k"), F.max("early").alias("early"), F.bit_xor("docs").alias("docs"))
    entries.where("k > 1 and early").select("entry", "main", F.xxhash64("docs", "main").alias("group")).write.parquet(f"{folder}/entries")
    rows.join(spark.read.parquet(f"{folder}/entries"), "entry").groupBy(
        "group", "doc", "label", "size", (F.col("label") == F.col("main")).alias("in_main")).agg(
        F.max("rest").alias("rest")).join(parities(sets), "doc").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    partners = F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    small = shared.where(early).select("group", F.explode(partners).alias("in_main"), *[F.col(c).alias(f"{c}_") for c in ("doc", "label", "size", "rest", "bits")])
    reach = F.least("rest", "rest_") * (1 + similarity) >= similarity * (F.col("size") + F.col("size_")) - SLACK
    apart = sum(F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("bits_")[i])) for i in range(PARITY_BITS // 64))
    close = apart * (1 + similarity) <= (1 - similarity) * (F.col("size") + F.col("size_")) + SLACK
    found = small.join(shared, ["group", "in_main"]).where((F.col("label") != F.col("label_")) & (F.col("size_") <= F.col("size")) & reach & close)
    return found.select(F.least("doc", "doc_").alias("a"), F.greatest("doc", "doc_").alias("b")).distinct()
