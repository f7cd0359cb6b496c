"""Mixing documents of overlapping sources to target weights."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.workspace import new_workspace

WORD = r"[^\x20\x09-\x0D]+"
#: Documents are drawn in ``LEVELS`` steps, each telling ``FAN`` groups apart.
FAN, LEVELS, PASSES = 1024, 3, 3


def source_targets(sizes: dict[str | None, int], weights: list[float], most: int) -> dict[str | None, float]:
    """Share the total size among sources by weight; none gets more than ``most`` times its own size.

    Weights repeat along the sources' code-point order, null last. What a full source
    can't take is shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, free = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > most * sizes[s]}
        for s in full or free:
            targets[s] = float(most * sizes[s]) if full else unit * weight[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def route(patterns: dict[tuple, int], targets: dict, most: int) -> dict[tuple, dict[object, int]]:
    """Minimum-cost flow of words from membership patterns to source targets.

    ``patterns`` maps each set of sources (a tuple) to the size of the documents that belong to
    exactly those. A pattern offers its size ``most`` times; the k-th repetition costs k per
    word, so repetitions spread over patterns before any is repeated more often. Flow is sent
    along cheapest paths (found with a priority queue over the residual graph, which has one node for each
    pattern and source). Returns words taken per pattern and source.
    """
    flow = {p: dict.fromkeys(p, 0) for p in patterns}
    need = {s: round(t) for s, t in targets.items()}
    used = dict.fromkeys(patterns, 0)
    while any(need.values()):
        # Cost of one more word of each pattern, then of reaching each source through reroutings.
        start = {p: used[p] // n for p, n in patterns.items() if n and used[p] < most * n}
        best, heap = {}, [(c, i, ("pattern", p), None) for i, (p, c) in enumerate(start.items())]
        heapq.heapify(heap)
        tick, end = len(heap), None
        while heap:
            cost, _, node, via = heapq.heappop(heap)
            if node in best:
                continue
            best[node] = via
            kind, key = node
            if kind == "source" and need[key]:
                end = node
                break
            # A source that has its fill can hand back words of another pattern, which then serve elsewhere.
            onward = [("source", s) for s in key] if kind == "pattern" else [("pattern", p) for p in patterns if flow[p].get(key)]
            for n in onward:
                if n not in best:
                    tick += 1
                    heapq.heappush(heap, (cost, tick, n, node))
        if end is None:
            break
        path = [end]
        while best[path[-1]] is not None:
            path.append(best[path[-1]])
        path.reverse()
        first = path[0][1]
        room = min([need[end[1]], patterns[first] - used[first] % patterns[first]] + [flow[path[i + 1][1]][path[i][1]] for i in range(1, len(path) - 1, 2)])
        used[first] += room
        need[end[1]] -= room
        for i in range(0, len(path), 2):
            flow[path[i][1]][path[i + 1][1]] += room
            if i:
                flow[path[i][1]][path[i - 1][1]] -= room
    return flow


def draw(docs: DataFrame, extra: dict[str, int], seed: int) -> DataFrame:
    """Choose whole documents of each ``pattern`` whose sizes add up to about its ``extra`` words.

    Documents stand in a seeded random order, and are taken up to the one that would exceed the
    words wanted. ``PASSES`` further passes go on behind it with documents small enough for what is left.
    Each pass finds its line in steps: it sums ``FAN`` groups of the order per pattern, takes those that
    fit and looks into the next one, so that no task sorts a pattern. Adds ``drawn`` (0 or 1).
    """
    spark = docs.sparkSession
    state = docs.withColumn("_h", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(FAN**LEVELS)))  # LEVELS digits in base FAN
    left, begin, passes = dict(extra), dict.fromkeys(extra, 0), {p: [] for p in extra}
    for _ in range(1 + PASSES):
        now = {p: (begin[p], begin[p], FAN**LEVELS, left[p], left[p]) for p in extra if left[p]}
        for level in range(LEVELS):
            if not now:
                break
            span = FAN ** (LEVELS - 1 - level)
            line = spark.createDataFrame([(p, *x) for p, x in now.items()], "pattern string, _begin long, _from long, _to long, _most long, _left long")
            inside = state.join(F.broadcast(line), "pattern").where(
                (F.col("_h") >= F.greatest("_begin", "_from")) & (F.col("_h") < F.col("_to")) & (F.col("size") <= F.col("_most")))
            groups = inside.groupBy("pattern", "_left", (F.floor(F.col("_h") / span) * span).alias("_at")).agg(F.sum("size").alias("_n"))
            groups = groups.withColumn("_sum", F.sum("_n").over(Window.partitionBy("pattern").orderBy("_at")))
            over = groups.where(F.col("_sum") > F.col("_left")).groupBy("pattern").agg(
                F.min("_at").alias("at"), F.min_by(F.col("_left") - F.col("_sum") + F.col("_n"), "_at").alias("left"))
            found = {r["pattern"]: r for r in over.collect()}  # a row for each pattern
            for p, (first, _, to, most, _) in list(now.items()):
                if p in found:
                    now[p] = (first, found[p]["at"], found[p]["at"] + span, most, found[p]["left"])
                else:  # all that is left fits
                    passes[p].append((first, to, most))
                    del now[p]
                    left[p] = 0
        for p, (first, at, to, most, rest) in now.items():
            passes[p].append((first, at, most))
            begin[p], left[p] = to, rest
    cuts = spark.createDataFrame(list(passes.items()), "pattern string, _passes array<struct<lo: long, hi: long, most: long>>")
    taken = F.exists("_passes", lambda x: (F.col("_h") >= x["lo"]) & (F.col("_h") < x["hi"]) & (F.col("size") <= x["most"]))
    return state.join(F.broadcast(cuts), "pattern", "left").withColumn("drawn", F.when(taken, 1).otherwise(0)).drop("_h", "_passes")


def mix(docs: DataFrame, weights: list[float], most: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document a mix of the given source weights takes.

    ``docs`` has ``doc_id``, ``size`` (words) and ``sources`` (array of the sources it belongs to;
    null is a source of its own; an empty array belongs to none and is not taken). Documents are
    grouped by membership pattern; the flow between patterns and sources is solved on the driver,
    whose input is a row for each pattern, so sources should be few (hundreds), like crawls or
    licences, not like hosts. Every document is taken whole: ``taken`` is 0 to ``most`` times its size.
    Adds ``taken``, and ``source_size`` and ``target`` of the document's first source.
    """
    spark = docs.sparkSession
    pattern = F.array_sort(F.array_distinct(F.transform("sources", lambda s: F.concat(F.when(s.isNull(), "1").otherwise("0"), F.coalesce(s, F.lit(""))))))
    docs = docs.withColumn("pattern", F.to_json(pattern))
    totals = docs.groupBy("pattern").agg(F.first(pattern).alias("sources"), F.sum("size").alias("size")).collect()
    plain = lambda s: s[1:] if s[0] == "0" else None
    patterns = {tuple(plain(s) for s in r["sources"]): r["size"] for r in totals if r["sources"]}
    names = {tuple(plain(s) for s in r["sources"]): r["pattern"] for r in totals if r["sources"]}
    sizes: dict[str | None, int] = {}
    for members, size in patterns.items():
        for s in members:
            sizes[s] = sizes.get(s, 0) + size
    targets = source_targets(sizes, weights, most)
    flow = route(patterns, targets, most)
    taken = {p: sum(f.values()) for p, f in flow.items()}
    plan = spark.createDataFrame(
        [(names[p], taken[p] // n if n else 0, sizes[p[0]], targets[p[0]]) for p, n in patterns.items()],
        "pattern string, whole long, source_size long, target double")
    return draw(docs, {names[p]: taken[p] % n for p, n in patterns.items() if n}, seed).join(F.broadcast(plan), "pattern", "left").withColumn(
        "taken", (F.col("size") * F.least(F.coalesce("whole", F.lit(0)) + F.col("drawn"), F.lit(most))).cast("long")).drop("pattern", "whole", "drawn")


def with_sizes(docs: DataFrame) -> DataFrame:
    """Size in words and the source as a one-element list, stored so that texts are read once. Null text has size 0."""
    path = f"{new_workspace(docs.sparkSession, 'mixing')}/sizes"
    docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.array(F.col("source").cast("string")).alias("sources")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1, repeating, takes of every document."""
    docs = with_sizes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix(docs, weights=[5, 2, 1]).select("doc_id", "size", "source_size", "target", "taken")
