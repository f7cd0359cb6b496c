"""Removal of passages that an earlier document, or an earlier place of the same one, already has.

A passage counts if it is at least ``size`` words long. Every such passage holds a whole anchor: a
block of ``size // 2`` words at a multiple of that length in the document it first stands in. So
the anchors of all documents are indexed, every rolling window of all documents probes them, and
only hits are extended to the exact repeats of ``size`` words, which join to maximal ones.

Chunks of documents send each distinct window once to the bucket that its hash belongs to, and get
one bit back for each. A passage that very many documents share therefore weighs no more than others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.llm.corpus import in_chunks, texts_of
from regflow.llm.hashing import runs, span_hashes, window_hashes

SENT = "bucket int, _chunk long, keys binary, facts binary"
ANSWER = "_chunk long, step int, bucket int, bits binary"


class Chunk:
    """The words of a chunk's documents, in ascending order of id, and their windows."""

    def __init__(self, docs: pd.DataFrame, size: int, buckets: int):
        self.docs = docs.sort_values(["doc_id", "text"], na_position="first")
        self.size, self.half, self.buckets = size, size // 2, buckets
        self.data, self.starts, self.ends, self.firsts = runs(self.docs["text"].tolist())
        self.words = span_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)
        self.owner = np.repeat(np.arange(len(self.docs)), np.diff(self.firsts))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows that lie inside one document."""
        n = max(0, len(self.words) - size + 1)
        at = np.flatnonzero(self.owner[:n] == self.owner[size - 1 : size - 1 + n])
        return at, window_hashes(self.words, size)[at]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct window hashes, and which of them are some document's block."""
        at, hashes = self.windows(self.half)
        keys, inverse = np.unique(hashes, return_inverse=True)
        block = np.zeros(len(keys), dtype=bool)
        block[inverse[(at - self.firsts[self.owner[at]]) % self.half == 0]] = True
        return keys, block

    def extended(self, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows of ``size`` words around hits: starts, distinct hashes, first window and hash number of each."""
        at, hashes = self.windows(self.half)
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        marked = np.zeros(len(self.words) + 1, dtype=np.int64)
        marked[at + 1] = (hit | (counts > 1))[inverse]
        before = np.cumsum(marked)
        at, hashes = self.windows(self.size)
        near = before[at + self.size - self.half + 1] > before[at]
        keys, first, inverse = np.unique(hashes[near], return_index=True, return_inverse=True)
        return at[near], keys, first, inverse

    def cut(self, keys: np.ndarray) -> np.ndarray:
        """Where each bucket begins in sorted hashes."""
        return np.searchsorted(bucket_of(keys, self.buckets), np.arange(self.buckets + 1))

    def bits(self, answers: pd.DataFrame, step: int, keys: np.ndarray) -> np.ndarray:
        """The answers of a step, in the order of the keys."""
        out, cut = np.zeros(len(keys), dtype=bool), self.cut(keys)
        own = answers[answers["step"] == step]
        for bucket, bits in zip(own["bucket"], own["bits"]):
            n = cut[bucket + 1] - cut[bucket]
            out[cut[bucket] : cut[bucket + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)
        return out


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def sent(chunk: Chunk, number: int, keys: np.ndarray, key_type: str, facts) -> pd.DataFrame:
    """A row for each bucket that gets keys; ``facts`` gives what is told about a range of them."""
    cut = chunk.cut(keys)
    rows = [(b, number, keys[i:j].astype(key_type).tobytes(), facts(i, j)) for b, (i, j) in enumerate(zip(cut, cut[1:])) if i < j]
    return pd.DataFrame(rows, columns=["bucket", "_chunk", "keys", "facts"])


def answered(group: pd.DataFrame, step: int, key_type: str, decide) -> pd.DataFrame:
    """Bring equal keys of all chunks together, decide on each, and send every chunk its bits."""
    parts = [np.frombuffer(k, key_type) for k in group["keys"]]
    keys = np.concatenate(parts)
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=keys[order[:1]] + np.array(1, key_type)) != 0
    out = np.zeros(len(keys), dtype=bool)
    out[order] = decide(order, np.flatnonzero(new), np.cumsum(new) - 1, [len(p) for p in parts])
    ends = np.cumsum([len(p) for p in parts])
    bits = [np.packbits(out[e - len(p) : e]).tobytes() for p, e in zip(parts, ends)]
    return pd.DataFrame({"_chunk": group["_chunk"], "step": step, "bucket": group["bucket"], "bits": bits})


def without_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """Every document's words, without those that repeat an earlier passage of ``size`` words or more.

    Returns ``doc_id, n_words, n_removed, kept``. ``kept`` is the text without the removed words and the white
    space after each; a text without repeats stays as it is. Earlier means a smaller id, or an earlier start in
    the same document; rows with the same id count in order of their text. Null text is empty and stays null.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunked = in_chunks(texts_of(docs))
    number = lambda key: int(key[0])

    def send_anchors(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(group, size, buckets)
        keys, block = chunk.anchors()
        return sent(chunk, number(key), keys, "<u4", lambda i, j: np.packbits(block[i:j]).tobytes())

    def find_hits(group: pd.DataFrame) -> pd.DataFrame:
        def decide(order, firsts, which, lengths):
            block = np.concatenate([np.unpackbits(np.frombuffer(f, np.uint8), count=n) for f, n in zip(group["facts"], lengths)])
            return ((np.add.reduceat(block[order], firsts, dtype=np.int64) > 0) & (np.diff(firsts, append=len(order)) > 1))[which]

        return answered(group, 1, "<u4", decide)

    def send_extended(key: tuple, group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(group, size, buckets)
        at, keys, first, _ = chunk.extended(chunk.bits(answers, 1, chunk.anchors()[0]))
        ids = chunk.docs["doc_id"].to_numpy()[chunk.owner[at[first]]] if len(at) else np.zeros(0, np.int64)
        return sent(chunk, number(key), keys, "<u8", lambda i, j: ids[i:j].astype("<i8").tobytes())

    def find_earlier(group: pd.DataFrame) -> pd.DataFrame:
        def decide(order, firsts, which, lengths):
            ids = np.concatenate([np.frombuffer(f, "<i8") for f in group["facts"]])[order]
            return np.minimum.reduceat(ids, firsts)[which] < ids

        return answered(group, 2, "<u8", decide)

    def remove(key: tuple, group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(group, size, buckets)
        at, keys, first, inverse = chunk.extended(chunk.bits(answers, 1, chunk.anchors()[0]))
        repeated = chunk.bits(answers, 2, keys)[inverse] if len(at) else np.zeros(0, dtype=bool)
        repeated |= np.arange(len(at)) != first[inverse] if len(at) else False
        cover = np.zeros(len(chunk.words) + 1, dtype=np.int64)
        np.add.at(cover, at[repeated], 1)
        np.add.at(cover, at[repeated] + size, -1)
        gone = np.cumsum(cover[:-1]) > 0
        removed = np.bincount(chunk.owner[gone], minlength=len(chunk.docs))
        texts = chunk.docs["text"].tolist()
        after = np.append(chunk.starts[1:], len(chunk.data))  # a removed word goes with the space behind it
        for i in np.flatnonzero(removed):
            own = slice(chunk.firsts[i], chunk.firsts[i + 1])
            raw = texts[i].encode("utf-8", "surrogatepass")
            begin = int(chunk.starts[own.start]) - (len(raw) - len(raw.lstrip(b" \t\n\v\f\r")))
            mark = np.zeros(len(raw) + 1, dtype=np.int64)
            np.add.at(mark, chunk.starts[own][gone[own]] - begin, 1)
            np.add.at(mark, np.minimum(after[own][gone[own]] - begin, len(raw)), -1)
            keep = np.cumsum(mark)[:-1] == 0
            texts[i] = np.frombuffer(raw, np.uint8)[keep].tobytes().decode("utf-8", "surrogatepass")
        return pd.DataFrame({"doc_id": chunk.docs["doc_id"].to_numpy(), "n_words": np.diff(chunk.firsts), "n_removed": removed, "kept": texts})

    # One query, so that the exchange that brings a chunk's documents together is made once for all three passes.
    by_chunk = chunked.groupBy("_chunk")
    hits = by_chunk.applyInPandas(send_anchors, SENT).groupBy("bucket").applyInPandas(find_hits, ANSWER)
    extended = by_chunk.cogroup(hits.groupBy("_chunk")).applyInPandas(send_extended, SENT)
    earlier = extended.groupBy("bucket").applyInPandas(find_earlier, ANSWER)
    return by_chunk.cogroup(hits.unionByName(earlier).groupBy("_chunk")).applyInPandas(
        remove, "doc_id long, n_words long, n_removed long, kept string")


def kept_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of 20 or more, and a checksum of the words kept."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    spaced = F.trim(F.regexp_replace(F.coalesce("kept", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))
