"""How far the vocabulary of each source is from that of the other sources in its language.

Equal texts of a language are brought together first, with the number of copies that each source holds, so that each
text is split into terms once however often it was copied. Term counts are weighted by these copies. Sources are
then compared on the terms that they have; terms that a source lacks share one probability and are only counted.

A term is a run of ASCII letters and characters beyond ASCII, with A to Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.llm.hashing import runs, slices
from regflow.workspace import new_workspace

#: Terms in fewer documents of a language are left out.
LEAST_DOCS = 3
#: Probabilities are whole numbers of this part of one, so that results are exact.
SCALE = 1_000_000_000
#: The number of terms listed per source.
TOP_TERMS = 200
#: Entries (a term of a source) that one task compares together.
CHUNK_ENTRIES = 250_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TERM_BYTES = np.zeros(256, dtype=np.uint8)
_TERM_BYTES[65:91] = _TERM_BYTES[97:123] = _TERM_BYTES[128:] = 1


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``lang, text, copies``: each text of a language once, with its number of documents in each source."""
    keyed = docs.withColumn("digest", F.sha2("text", 256))
    copies = keyed.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n")).groupBy("lang", "digest").agg(
        F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = keyed.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def _totals(groups: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct groups, and the sum of each of ``values`` in them."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    first = np.flatnonzero(np.diff(groups, prepend=-1))
    return groups[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values)


def term_counts(texts: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of each term in each source that has it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"], 4_000_000):
                rows = batch.iloc[part]
                data, starts, ends, firsts = runs(rows["text"].tolist(), _TERM_BYTES)
                offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
                letters = _LOWER[data[_TERM_BYTES[data] > 0]]
                coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
                width = max(1, len(coded.dictionary))
                owner = np.repeat(np.arange(len(rows)), np.diff(firsts))
                pairs, times = _totals(owner * width + coded.indices.to_numpy(), np.ones(len(owner), dtype=np.int64))
                # One row for each source that holds a copy of the text.
                held = rows["copies"].map(len).to_numpy()
                names = pd.DataFrame({"lang": np.repeat(rows["lang"].to_numpy(), held), "source": [c["source"] for cs in rows["copies"] for c in cs]})
                copies = np.array([c["n"] for cs in rows["copies"] for c in cs], dtype=np.int64)
                group = names.groupby(["lang", "source"], sort=False).ngroup().to_numpy()
                begin, of = (np.cumsum(held) - held), pairs // width
                at = np.repeat(np.arange(len(pairs)), held[of])
                copy = begin[of][at] + np.arange(len(at)) - np.repeat(np.cumsum(held[of]) - held[of], held[of])
                found, n, docs = _totals(group[copy] * width + (pairs % width)[at], times[at] * copies[copy], copies[copy])
                first = names.groupby(group).first()
                yield pd.DataFrame({
                    "lang": first["lang"].to_numpy()[found // width], "source": first["source"].to_numpy()[found // width],
                    "term": coded.dictionary.take(pa.array(found % width)).to_pandas(), "n": n, "docs": docs})

    return texts.mapInPandas(count, "lang string, source string, term string, n long, docs long").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def probability(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term among a total of kept terms, in parts of a billion, rounded down; at least 1."""
    whole = (F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")).alias("a")
    return F.call_function("div", whole, (total + terms).cast("decimal(20,0)")) + 1


def compare_sources(entries: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Sums of (p - q)^2 / q, rounded down term by term, over the terms of ``entries`` for each ordered pair of ``sources``.

    ``entries`` has ``term, source, p``; ``sources`` has ``source`` and ``p``, the probability of a term that it lacks.
    """
    sources = sources.sort_values("source", ignore_index=True)
    k, lacking = len(sources), sources["p"].to_numpy(np.int64)
    term, names = pd.factorize(entries["term"])
    source = pd.Index(sources["source"]).get_indexer(entries["source"])
    order = np.argsort(source, kind="stable")
    term, source, p = term[order], source[order], entries["p"].to_numpy(np.int64)[order]
    cut = np.searchsorted(source, np.arange(k + 1))
    off = lambda p, q: (p - q) ** 2 // q
    by_source = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[cut])
    values, shared = np.zeros((k, k), dtype=np.int64), np.zeros((k, k), dtype=np.int64)
    for s in range(k):
        own = slice(cut[s], cut[s + 1])
        has, ps = np.zeros(len(names), dtype=bool), np.full(len(names), lacking[s])
        has[term[own]], ps[term[own]] = True, p[own]
        values[s] += by_source(off(ps[term], p))  # terms that the other source has
        values[:, s] += by_source(np.where(has[term], 0, off(p, lacking[s])))  # terms that only the first one has
        shared[s] = by_source(has[term].astype(np.int64))
    size = np.diff(cut)
    values += (len(names) - size[:, None] - size[None, :] + shared) * off(lacking[:, None], lacking[None, :])
    a, b = np.nonzero(~np.eye(k, dtype=bool))
    label = sources["source"].to_numpy()
    return pd.DataFrame({"source": label[a], "item": label[b], "value": values[a, b]})


def audit_sources(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far sources are from each other, and the terms that set each one apart.

    With p and q probabilities of a term, its value is (p - q)^2 / q. Part ``pair`` has, for every other source of the
    language, the sum of these values over all terms, q being the other source's. Part ``term`` has the terms that a
    source uses more than its language does, up to rank 200. Ranks go by falling value, then by item.

    Null texts, languages and sources are empty ones; other columns don't matter, and repeated rows are documents of
    their own. The result has a row for every pair of sources in a language, so sources should be
    collections (thousands at most), not single sites.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "source-audit")

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = store(term_counts(distinct_texts(docs)), "counts")
    kept = store(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCS).drop("docs"), "kept")
    entries = store(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "entries")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    sums = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("entries"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(sums, ["lang", "source"], "left").fillna(0)
    per_lang = Window.partitionBy("lang")
    groups = store(groups.withColumn("chunks", F.ceil(F.sum("entries").over(per_lang) / CHUNK_ENTRIES + F.lit(0.5)).cast("int")), "groups")

    known = entries.join(groups.drop("entries"), ["lang", "source"]).withColumn("p", probability(F.col("n"), F.col("total"), F.col("terms")))
    lacking = F.when(F.col("terms") > 0, probability(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1)
    sides = groups.select("lang", "source", lacking.alias("p"), F.explode(F.sequence(F.lit(1), "chunks")).alias("chunk"))
    dealt = known.select("lang", (F.pmod(F.xxhash64("term"), "chunks") + 1).cast("int").alias("chunk"), "term", "source", "p")

    def compare(key: tuple, entries: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        return compare_sources(entries, sources).assign(lang=key[0])[["lang", "source", "item", "value"]]

    pairs = dealt.groupBy("lang", "chunk").cogroup(sides.groupBy("lang", "chunk")).applyInPandas(compare, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    q = probability(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = known.withColumn("q", q).where("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"), F.lit("term").alias("part"))
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked(pairs).select(columns).union(ranked(terms).where(F.col("rank") <= TOP_TERMS).select(columns))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ in their words, language by language."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
