"""Log probabilities of documents by context-tree weighting, next to a word-unigram base.

The model reads lower-cased text (A-Z only) as bytes: words joined by one space, then one end byte. Chunks of
documents count their distinct contexts and words and send each once to the bucket that it belongs to. Buckets hold
whole subtrees below three context bytes. What lies above, at most 2**24 entries whatever the corpus, is
put together once and goes to every bucket, which then answers with a log probability for each context and word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.llm.context_tree import weigh
from regflow.llm.corpus import in_chunks, texts_of
from regflow.llm.hashing import mix, slices, word_hashes

DEPTH, TOP = 5, 2
CHUNK = 8_000_000
END_WORD = np.uint64(0x9D39247E33776D41)
COUNTS = "bucket int, _chunk long, kind int, keys binary, counts binary"
ABOVE = "key long, n double, " + ", ".join(f"w{b} double" for b in range(8))
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
CONTEXTS, WORDS = 0, 1


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``DEPTH`` bytes before it, nearest first, and the text it belongs to. Texts begin after end bytes."""
    data = np.frombuffer(b"".join(b"\n" * DEPTH + t + b"\n" for t in texts), np.uint8).astype(np.uint64)
    keys = np.zeros(len(data) - DEPTH, dtype=np.uint64)
    for back in range(1, DEPTH + 1):
        keys = keys << np.uint64(8) | data[DEPTH - back : len(data) - back]
    keys = keys << np.uint64(8) | data[DEPTH:]
    lengths = np.array([len(t) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    return keys[np.arange(lengths.sum()) + owner * DEPTH], owner


def read(docs: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, int, np.ndarray, np.ndarray]]:
    """For some documents at a time: contexts, then tokens (words and ends), each with the documents they belong to."""
    for part in slices(docs["text"]):
        rows = docs.iloc[part]
        texts = [b" ".join((t or "").encode("utf-8", "surrogatepass").lower().split()) for t in rows["text"]]
        yield rows, CONTEXTS, *contexts(texts)
        words, firsts = word_hashes([t.decode("utf-8", "surrogatepass") for t in texts])
        n = np.arange(len(texts))
        yield rows, WORDS, np.append(words, np.full(len(n), END_WORD)), np.append(np.repeat(n, np.diff(firsts)), n)


def runs_of(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array, and where each begins."""
    first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    return ordered[first], first


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sums of their counts."""
    order = np.argsort(keys)
    found, first = runs_of(keys[order])
    return found, np.add.reduceat(counts[order], first, dtype=np.float64) if len(first) else np.zeros(0)


def distinct(docs: pd.DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Distinct contexts and words of a chunk, with their counts in the documents that the model learns from."""
    keys, learnt = {CONTEXTS: [], WORDS: []}, []
    for rows, kind, found, owner in read(docs):
        own = ~rows["held_out"].to_numpy(dtype=bool)[owner]
        if kind == CONTEXTS:  # room for one more bit, so that plain sorting does
            keys[kind].append(found << np.uint64(1) | own)
        else:
            keys[kind].append(found)
            learnt.append(own)
    ordered = np.sort(np.concatenate(keys[CONTEXTS]))
    found, first = runs_of(ordered >> np.uint64(1))
    counts = np.add.reduceat((ordered & np.uint64(1)).astype(np.float64), first)
    return {CONTEXTS: (found, counts), WORDS: merged(np.concatenate(keys[WORDS]), np.concatenate(learnt))}


def bucket_of(kind: int, keys: np.ndarray, buckets: int) -> np.ndarray:
    whole = mix(keys >> np.uint64(8 * (DEPTH - TOP))) if kind == CONTEXTS else keys
    return ((whole >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def collected(group: pd.DataFrame, kind: int) -> tuple[pd.DataFrame, list[np.ndarray], np.ndarray, np.ndarray]:
    """A bucket's rows of one kind, the keys of each, and all distinct keys with their counts in the training text."""
    own = group[group["kind"] == kind]
    keys = [np.frombuffer(k, "<u8") for k in own["keys"]]
    every = merged(np.concatenate(keys), np.frombuffer(b"".join(own["counts"]), "<u4")) if keys else (np.zeros(0, np.uint64), np.zeros(0))
    return own, keys, *every


def finish_top(rows: pd.DataFrame) -> dict[str, np.ndarray | float]:
    """Weigh the upper levels. There, a bit's probability is ``base + slope * (its probability further down)``."""
    rows = rows.sort_values("key")
    totals, rows = rows[rows["key"] < 0], rows[rows["key"] >= 0]
    keys, counts = rows["key"].to_numpy().astype(np.uint64), rows["n"].to_numpy()
    below = []
    for b in range(8):
        node = keys >> np.uint64(8 - b)
        below.append(np.add.reduceat(rows[f"w{b}"].to_numpy(), np.flatnonzero(np.diff(node, prepend=~node[:1]))))
    ends = [weigh(keys, counts, TOP, 0, list(below), np.full((8, len(keys)), x))[3] for x in (0.0, 1.0)]
    return {"keys": keys, "base": ends[0], "slope": ends[1] - ends[0], "tokens": totals["n"].sum(), "words": totals["w0"].sum()}


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all documents by a model of those that aren't held out.

    ``held_out`` is an expression of ``doc_id``. Null text is empty: one end token. ``score`` is the model's log10
    probability of the text, ``base_score`` that of its tokens by their smoothed training frequencies.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_chunk = in_chunks(texts_of(docs), CHUNK).withColumn("held_out", F.coalesce(held_out, F.lit(False))).groupBy("_chunk")
    ordered = lambda group: group.sort_values(["doc_id", "text"], na_position="first")

    def send(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for kind, (keys, counts) in distinct(ordered(group)).items():
            bucket = bucket_of(kind, keys, buckets)
            order = np.argsort(bucket, kind="stable")
            cut = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows += [(b, int(key[0]), kind, keys[order[i:j]].tobytes(), counts[order[i:j]].astype("<u4").tobytes())
                     for b, (i, j) in enumerate(zip(cut, cut[1:])) if i < j]
        return pd.DataFrame(rows, columns=["bucket", "_chunk", "kind", "keys", "counts"])

    def summarise(group: pd.DataFrame) -> pd.DataFrame:
        _, _, words, n = collected(group, WORDS)
        total = pd.DataFrame({"key": [-1], "n": [n.sum()], "w0": [float((n > 0).sum())]} | {f"w{b}": [0.0] for b in range(1, 8)})
        _, _, keys, counts = collected(group, CONTEXTS)
        if not len(keys):
            return total
        keys, counts, below, _, _ = weigh(keys, counts, DEPTH, TOP + 1)
        out = {"key": keys.astype(np.int64), "n": counts}
        for b in range(8):  # what a node has from its children stands at its first key
            node = keys >> np.uint64(8 - b)
            out[f"w{b}"] = np.zeros(len(keys))
            out[f"w{b}"][np.flatnonzero(np.diff(node, prepend=~node[:1]))] = below[b]
        return pd.concat([total, pd.DataFrame(out)])

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        top = finish_top(rows)
        return pd.DataFrame({"keys": [top["keys"].tobytes()], "base": [top["base"].astype("<f4").tobytes()], "slope": [top["slope"].astype("<f4").tobytes()],
                             "tokens": [int(top["tokens"])], "words": [int(top["words"])]})

    def answer(group: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        top, out = top.iloc[0], []
        rows, sent, keys, counts = collected(group, CONTEXTS)
        if len(keys):
            above, _, _, chance, own = weigh(keys, counts, DEPTH, TOP + 1)
            at = np.searchsorted(np.frombuffer(top["keys"], np.uint64), above)[own]
            base, slope = (np.frombuffer(top[x], "<f4").reshape(8, -1) for x in ("base", "slope"))
            out.append((rows, sent, keys, np.log10(base[:, at] + slope[:, at] * chance).sum(axis=0)))
        rows, sent, keys, counts = collected(group, WORDS)
        out.append((rows, sent, keys, counts))
        return pd.concat([pd.DataFrame({
            "_chunk": rows["_chunk"], "kind": rows["kind"], "bucket": rows["bucket"], "tokens": top["tokens"], "words": top["words"],
            "found": [values[np.searchsorted(keys, k)].astype("<f4").tobytes() for k in sent]}) for rows, sent, keys, values in out])

    def score(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        group = ordered(group)
        known = {}
        for kind, (keys, _) in distinct(group).items():
            own = answers[answers["kind"] == kind].sort_values("bucket")
            order = np.argsort(bucket_of(kind, keys, buckets), kind="stable")
            values = np.empty(len(keys))
            values[order] = np.frombuffer(b"".join(own["found"]), "<f4")
            known[kind] = keys, values
        tokens, words = int(answers["tokens"].iloc[0]), int(answers["words"].iloc[0])
        found = []
        for rows, kind, keys, owner in read(group):
            n = len(rows)
            if kind == CONTEXTS:
                ordered_keys = np.sort(keys << np.uint64(16) | owner.astype(np.uint64))
                found_keys, first = runs_of(ordered_keys >> np.uint64(16))
                values = known[kind][1][np.searchsorted(known[kind][0], found_keys)]
                scores = np.bincount((ordered_keys & np.uint64(65_535)).astype(np.int64), np.repeat(values, np.diff(first, append=len(keys))), n)
                continue
            values = known[kind][1][np.searchsorted(known[kind][0], keys)]
            base = np.log10((values + 0.5) / (tokens + 0.5 * (words + 1)))
            found.append(pd.DataFrame({
                "doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_tokens": np.bincount(owner, minlength=n),
                "n_known": np.bincount(owner, values > 0, n).astype(np.int64), "train_tokens": tokens, "base_score": np.bincount(owner, base, n), "score": scores}))
        return pd.concat(found)

    counts = by_chunk.applyInPandas(send, COUNTS).groupBy("bucket")
    above = counts.applyInPandas(summarise, ABOVE).groupBy("key").agg(*[F.sum(c).alias(c) for c in ["n", *(f"w{b}" for b in range(8))]])
    top = above.groupBy().applyInPandas(finish, "keys binary, base binary, slope binary, tokens long, words long")
    everywhere = top.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    answers = counts.cogroup(everywhere.groupBy("bucket")).applyInPandas(
        lambda group, top: answer(group, top) if len(group) else pd.DataFrame(columns=["_chunk", "kind", "bucket", "tokens", "words", "found"]),
        "_chunk long, kind int, bucket int, tokens long, words long, found binary")
    return by_chunk.cogroup(answers.groupBy("_chunk")).applyInPandas(score, SCORES)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a model of the training documents; a fifth of all ids is held out."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
