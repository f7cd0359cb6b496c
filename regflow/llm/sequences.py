"""Token ids in Arrow files of fixed-size rows.

Each file holds record batches of equal-length rows: ``ids`` and ``mask`` are fixed-size
lists of ``width`` entries, so that row ``i`` of a batch lies at ``i * width`` and is read
without copying. A document takes as many rows as it needs, numbered from 0 in ``part``; the
mask is false where its last row is filled up. A batch never ends inside a document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.llm.corpus import open_for_reading, open_for_writing, texts_of
from regflow.llm.tokens import encoder, read_tokenizer
from regflow.workspace import new_workspace

FILE_SCHEMA = "file string, first_doc long, nth int, n_tokens long"
WIDTH = 128
#: Ids in one record batch, and in one file, before the next one begins.
BATCH_IDS, FILE_IDS = 1_000_000, 64_000_000


def row_schema(width: int, wide_ids: bool) -> pa.Schema:
    return pa.schema([
        ("doc_id", pa.int64()), ("part", pa.int32()), ("ids", pa.list_(pa.uint32() if wide_ids else pa.uint16(), width)), ("mask", pa.list_(pa.bool_(), width)),
    ])


def to_batch(doc_ids: list[int], encoded: list[bytes], schema: pa.Schema) -> pa.RecordBatch:
    """Lay the documents' ids out in rows of the schema's width."""
    width = schema.field("ids").type.list_size
    lengths = np.array([len(e) // 4 for e in encoded], dtype=np.int64)
    rows = -(-lengths // width)
    shift = np.cumsum(rows * width) - rows * width - (np.cumsum(lengths) - lengths)
    at = np.arange(lengths.sum()) + np.repeat(shift, lengths)
    ids = np.zeros(rows.sum() * width, dtype=schema.field("ids").type.value_type.to_pandas_dtype())
    mask = np.zeros(len(ids), dtype=bool)
    ids[at], mask[at] = np.frombuffer(b"".join(encoded), dtype="<u4"), True
    return pa.record_batch([
        pa.array(np.repeat(np.array(doc_ids, dtype=np.int64), rows)),
        pa.array((np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)).astype(np.int32)),
        pa.FixedSizeListArray.from_arrays(pa.array(ids), type=schema.field("ids").type),
        pa.FixedSizeListArray.from_arrays(pa.array(mask), type=schema.field("mask").type),
    ], schema=schema)


def write_sequences(docs: DataFrame, folder: str, end_id: int, width: int = WIDTH, tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids and one end id, in ascending ``doc_id`` order, and return the table of files.

    Null text is empty: its row holds the end id alone. An empty table writes no file.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_tokenizer(tokenizer))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc, files, out, ids, encoded, pending = encoder(content.value), [], None, [], [], 0
        schema = row_schema(width, enc.tokenizer.get_vocab_size() > 1 << 16)

        def flush() -> None:
            nonlocal out, pending
            if not ids:
                return
            if out is None:
                sink, address = open_for_writing(f"{folder}/ids", ".arrow")
                out = (sink, pa.ipc.new_file(sink, schema))
                files.append([address, ids[0], len(files), 0])
            out[1].write_batch(to_batch(ids, encoded, schema))
            files[-1][3] += pending
            ids.clear(), encoded.clear()
            pending = 0
            if files[-1][3] >= FILE_IDS:
                close()

        def close() -> None:
            nonlocal out
            if out:
                out[1].close(), out[0].close()
            out = None

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id), encoded.append(enc.encode(text, end_id))
                pending += len(encoded[-1]) // 4
                if pending >= BATCH_IDS:
                    flush()
        flush()
        close()
        yield pd.DataFrame(files, columns=["file", "first_doc", "nth", "n_tokens"])

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(write, FILE_SCHEMA).write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_sequences(files: DataFrame) -> DataFrame:
    """Read the files back: per document its place among all ids, its number of ids and their checksum."""
    before = Window.orderBy("first_doc", "nth").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start in zip(batch["file"], batch["start"]):
                with open_for_reading(file) as source, pa.ipc.open_file(source) as table:
                    for k in range(table.num_record_batches):
                        rows = documents_in(table.get_batch(k), start)
                        start = rows["start"].iloc[-1] + rows["n_tokens"].iloc[-1]
                        yield rows

    spread = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(spread, "file").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_in(batch: pa.RecordBatch, start: int) -> pd.DataFrame:
    """Per document of a record batch, whose first id is the ``start``-th of all."""
    width = batch.schema.field("ids").type.list_size
    ids = batch.column("ids").flatten().to_numpy()
    filled = np.add.reduceat(batch.column("mask").flatten().to_numpy(zero_copy_only=False), np.arange(0, len(ids), width), dtype=np.int64)
    doc_ids = batch.column("doc_id").to_numpy()
    firsts = np.flatnonzero(batch.column("part").to_numpy() == 0)
    lengths = np.add.reduceat(filled, firsts)
    crcs = [zlib.crc32(ids[f * width : f * width + n].astype("<u4")) for f, n in zip(firsts, lengths)]
    return pd.DataFrame({"doc_id": doc_ids[firsts], "start": start + np.cumsum(lengths) - lengths, "n_tokens": lengths, "ids_crc32": crcs})


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to Arrow files, read them back, and report each document's place in them."""
    folder = new_workspace(spark, "sequences")
    return read_sequences(write_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, end_id=2))
