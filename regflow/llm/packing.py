"""Best-fit packing of tokenised documents into sequences of a fixed capacity."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.llm.corpus import texts_of
from regflow.llm.tokens import encoder, read_tokenizer
from regflow.workspace import new_workspace

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces of one length that are numbered in one task.
NUMBERED_TOGETHER = 100_000


class RoomTree:
    """Segment tree over remaining capacities: finds the smallest one, of at least a given size, that has open bins."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.size)

    def mark(self, room: int, has_bins: bool) -> None:
        i = room + self.size
        self.open[i] = has_bins
        while i > 1:
            i //= 2
            self.open[i] = self.open[2 * i] or self.open[2 * i + 1]

    def tightest(self, least: int) -> int | None:
        i = least + self.size
        if self.open[i]:
            return least
        while i > 1:
            if i % 2 == 0 and self.open[i + 1]:
                i += 1
                while i < self.size:
                    i = 2 * i if self.open[2 * i] else 2 * i + 1
                return i - self.size
            i //= 2
        return None


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` items of each length, longest first, each into the tightest open bin.

    Bins with the same room are kept as ranges of bin numbers, so the work depends on the
    number of distinct lengths (at most ``capacity``), not on the number of items.

    Returns slots ``(length, first item, first bin, items per bin, offset)``: from that item
    of the length on, items fill bins from the first bin up, starting at the offset.
    """
    tree, ranges, slots, bins = RoomTree(capacity), {}, [], 0

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            ranges.setdefault(room, []).append((first, n))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        item, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, per = capacity, capacity // length
                first, n = bins, -(-left // per)
                bins += n
            else:
                per = room // length
                first, n = ranges[room].pop()
                if not ranges[room]:
                    tree.mark(room, False)
            slots.append((length, item, first, per, capacity - room))
            full = min(n, left // per)
            leave(room - per * length, first, full)
            item, left, first, n = item + full * per, left - full * per, first + full, n - full
            if left and n:
                leave(room - left * length, first, 1)
                item, left, first, n = item + left, 0, first + 1, n - 1
            leave(room, first, n)
    return slots


def token_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Each document's ids and one end id, cut into pieces of at most ``capacity`` ids. Null text is empty."""
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = encoder(content.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = enc.encode(text, end_id)
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts_of(docs).mapInPandas(cut, PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (``doc_id, piece, length``) by best-fit decreasing.

    All pieces of the table share one packing. Only the number of pieces of each length, at most
    ``capacity`` rows, reaches the driver. Pieces of one length are interchangeable; they are
    numbered in groups of bounded size, however common the length is. Repeated rows are separate pieces.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = sorted(best_fit_decreasing(counts, capacity))
    groups = max(1, -(-sum(counts.values()) // NUMBERED_TOGETHER))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n")).select(
        "length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    own = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    numbered = grouped.withColumn("_item", F.row_number().over(own) - 1).join(firsts, ["length", "_group"])
    table = np.array(slots, dtype=np.int64).reshape(-1, 5)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            item = batch.pop("_item").to_numpy()
            slot = table[np.searchsorted(keys, (batch["length"].to_numpy() << 48) + item, side="right") - 1]
            nth = item - slot[:, 1]
            batch["sequence_id"] = slot[:, 2] + nth // slot[:, 3]
            batch["offset"] = slot[:, 4] + nth % slot[:, 3] * batch["length"].to_numpy()
            yield batch

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return numbered.select(*columns, (F.col("_first") + F.col("_item")).cast("long").alias("_item")).mapInPandas(
        place, PIECE_SCHEMA + ", sequence_id long, offset long")


def pack_documents(spark: SparkSession, docs: DataFrame, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences; the pieces are stored once in the shared folder."""
    path = f"{new_workspace(spark, 'packing')}/pieces"
    token_pieces(docs, capacity, end_id).write.parquet(path)
    return pack(spark.read.parquet(path), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096 tokens."""
    return pack_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
