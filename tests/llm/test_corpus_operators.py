"""Corpus operators against brute force, on small made-up documents with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from regflow.llm import (classifier, context_tree, fingerprints, mixing, near_copies, nearest, packing, repeats, scoring, sequences, tokens, warc)
from regflow.llm.components import connected
from regflow.llm.rare_shingles import pairs_between_classes
from regflow.workspace import new_workspace

SCHEMA = "doc_id long, text string, source string, _chunk string"


def made_up_texts(seed: int = 3) -> list[str | None]:
    """Random words, with shared passages, copies, nulls, empty, blank and very long texts."""
    rng = random.Random(seed)
    words = lambda n: " ".join(rng.choice("alpha beta Gamma delta é ñu x, end. <|endoftext|> 12".split()) + str(rng.randrange(40)) for _ in range(n))
    passage, original = words(60), words(120)
    edited = original.replace(original.split()[50], "changed")
    return [None, "", " \n\t", "one", original, original, edited, words(30) + "\n" + passage, passage + " " + words(30), words(9000), f"{passage}\n{passage}",
            *[words(rng.randrange(1, 80)) for _ in range(25)], "a\x1cb c\x00d 'S İΣ é"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids count down; ``_chunk`` is a column that an operator might use for itself."""
    rows = [(1000 - i, t, None if i % 7 == 0 else f"s{i % 3}", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id", "s0", "mine")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_ids(texts, end):
    encode = tokens.Encoder(tokens.read_tokenizer()).tokenizer.encode_batch
    return [np.array(e.ids + [end], dtype="<u4") for e in encode([t or "" for t in texts], add_special_tokens=False)]


def test_repeated_passages_equal_brute_force(docs, texts, empty):
    seen, want = set(), {}
    for doc_id, text in sorted((1000 - i, t) for i, t in enumerate(texts)):
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        want[doc_id] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    got = {r.doc_id: (r.n_words, r.n_removed, (r.kept or "").encode().split()) for r in repeats.without_repeats(docs).collect()}
    assert got == want and sum(n for _, n, _ in want.values()) > 100
    assert repeats.without_repeats(empty).count() == 0


def test_near_copies_are_classed_together(docs, texts, empty):
    classes = {r.doc_id: r.class_id for r in near_copies.near_copies(docs).collect()}
    assert len(classes) == len(texts)
    assert classes[996] == classes[995] == classes[994] == 994
    assert all(classes[i] == i for i in (1000, 999, 998, 997)) and sum(a != b for a, b in classes.items()) == 2
    assert near_copies.near_copies(empty).count() == 0


def test_near_copies_within_a_template_family(spark):
    """Made-up letters from one template: all are alike, but only the two letters of each pair are near copies."""
    words = lambda name, n: " ".join(f"{name}w{i}" for i in range(n))
    letters = [f"{words('template', 300)} {words(f'pair{i // 2}', 17)} {words(f'own{i}', 33)}" for i in range(300)]
    shingles = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, letters)]
    alike = lambda i, j: len(shingles[i] & shingles[j]) / len(shingles[i] | shingles[j])
    assert all((alike(i, j) >= 0.8) == (i // 2 == j // 2) for i in range(300) for j in range(i))
    rows = spark.createDataFrame(list(enumerate(letters)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copies.near_copies(rows).collect()} == {i: i - i % 2 for i in range(300)}


def test_texts_of_one_template_are_paired_only_if_similar(spark, tmp_path):
    """Made-up sets from one template, each with 14 entries of its own; every tenth differs from the one before in two entries."""
    rng = np.random.default_rng(5)
    template, sets = rng.integers(0, 2**32, 146, dtype="<u4"), []
    for i in range(200):
        entries = (sets[-1] if i % 10 == 9 else template).copy()
        entries[rng.choice(146, 2 if i % 10 == 9 else 14, replace=False)] = rng.integers(0, 2**32, 2 if i % 10 == 9 else 14, dtype="<u4")
        sets.append(entries)
    alike = lambda a, b: (n := len(np.intersect1d(a, b))) / (len(a) + len(b) - n)
    want = {(i, j) for j in range(200) for i in range(j) if alike(sets[i], sets[j]) >= 0.8}
    rows = spark.createDataFrame([(i, i, bytearray(np.sort(s).tobytes())) for i, s in enumerate(sets)], "doc long, label long, shingles binary")
    got = {(r.a, r.b) for r in pairs_between_classes(rows, 0.8, str(tmp_path)).collect()}
    assert len(want) >= 20 and want <= got and len(got) < 100


def test_texts_are_not_shuffled_to_find_those_with_given_ids(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = near_copies.with_ids(docs, docs.where("doc_id % 7 = 0").select("doc_id"))
        assert {r.doc_id for r in found.collect()} == set(range(0, 1000, 7))
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_weighted_near_copies(spark):
    """Made-up texts with the same shingles: only in the first two does each occur about as often."""
    passage = " ".join(f"w{i}" for i in range(40))
    texts = [" ".join([passage] * 9), " ".join([passage] * 10), " ".join([passage] * 2)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = lambda counted: {r.doc_id: r.class_id for r in near_copies.near_copies(rows, counted=counted).collect()}
    assert classes(False) == {0: 0, 1: 0, 2: 0} and classes(True) == {0: 0, 1: 0, 2: 2}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    labels = {r.node: r.label for r in connected(spark.createDataFrame(links, "a long, b long"), new_workspace(spark, "components")).collect()}
    assert labels == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_token_files_round_trip(spark, docs, texts, empty):
    rows = sequences.read_sequences(sequences.write_sequences(docs, new_workspace(spark, "ids"), end_id=2, width=16)).orderBy("doc_id").collect()
    want = plain_ids(texts, 2)[::-1]
    assert [r.n_tokens for r in rows] == [len(w) for w in want] and [r.ids_crc32 for r in rows] == [zlib.crc32(w) for w in want]
    assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]
    assert sequences.read_sequences(sequences.write_sequences(empty, new_workspace(spark, "ids"), end_id=2)).count() == 0


def test_packing_is_gapless_and_best_fit(docs, texts, spark, empty):
    rows = packing.pack_documents(spark, docs, capacity=512).orderBy("sequence_id", "offset").collect()
    ids, end = dict(zip(range(1000, 0, -1), plain_ids(texts, 1))), {}
    for r in rows:
        assert r.offset == end.get(r.sequence_id, 0) and r.offset + r.length <= 512
        end[r.sequence_id] = r.offset + r.length
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length]) == r.ids_crc32
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    assert packing.pack_documents(spark, empty).count() == 0


def test_counted_best_fit_uses_as_many_bins_as_item_by_item():
    rng = random.Random(1)
    for _ in range(30):
        items = sorted((rng.randrange(1, 33) for _ in range(200)), reverse=True)
        rooms: list[int] = []
        for n in items:
            fits = [r for r in rooms if r >= n]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 32) - n)
        slots = packing.best_fit_decreasing({n: items.count(n) for n in set(items)}, 32)
        bins = set()
        for length, group in {s[0]: [x for x in slots if x[0] == s[0]] for s in slots}.items():
            for (_, item, first, per, _), after in zip(group, [*(g[1] for g in group[1:]), items.count(length)]):
                bins |= {first + k // per for k in range(after - item)}
        assert len(bins) == len(rooms)


def test_mix_comes_near_targets(docs):
    rows = mixing.mix(mixing.with_sizes(docs), [5, 2, 1]).collect()
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    assert mixing.source_targets({"a": 10, "b": 10, None: 80}, [5, 2, 1], 3) == {"a": 30.0, "b": 30.0, None: 40.0}


def test_flow_reroutes_shared_documents():
    flow = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 4}, {"a": 12, "b": 14}, 1)
    assert sum(f.get("a", 0) for f in flow.values()) == 12 and sum(f.get("b", 0) for f in flow.values()) == 12


def test_scores_equal_a_direct_computation(docs, texts, empty):
    rows = {r.doc_id: r for r in scoring.score_documents(docs, F.col("doc_id") % 3 == 0).collect()}
    plain = [b" ".join((t or "").encode().lower().split()) for t in texts]
    keys, owner = scoring.contexts(plain)
    distinct, at = np.unique(keys, return_inverse=True)
    learnt = np.array([(1000 - o) % 3 != 0 for o in owner])
    chance = context_tree.weigh(distinct, np.bincount(at, learnt, len(distinct)), scoring.DEPTH, 0)[3]
    want = np.bincount(owner, np.log10(chance).sum(axis=0)[at], len(texts))
    assert [rows[1000 - i].score for i in range(len(texts))] == pytest.approx(want.tolist(), rel=1e-4)
    assert rows[1000].n_tokens == 1 and rows[1000].train_tokens == sum(len(p.split()) + 1 for i, p in enumerate(plain) if (1000 - i) % 3)
    assert scoring.score_documents(empty, F.lit(False)).count() == 0


def test_context_tree_probabilities_add_up():
    counts = np.zeros(256)
    counts[[97, 98]] = 5, 2
    chance = context_tree.weigh(np.arange(256, dtype=np.uint64), counts, 0, 0)[3]
    assert np.prod(chance, axis=0).sum() == pytest.approx(1)


def test_highest_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-50, 50, (400, 6))
    vectors[100:250] = vectors[100]  # many equal vectors, so ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None, 3, 4, 5, 6]), (902, []), (903, [1, 2])]
    got = nearest.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0, 10).collect()
    for q in range(0, 400, 50):
        scores = vectors @ vectors[q]
        want = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:10]
        assert [(-r.score, r.vec_id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == want


def test_archives_round_trip_with_revisits(spark):
    same, big = "<p>" + "é" * 600, 2**60
    pages = [(1, "http://b.org/x y?q=1", same), (2, None, None), (3, "http://a.org:80/", same), (big + 1, "not an address [", "short"), (big + 3, "http://b.org/", same), (None, "x", "y")]
    index = warc.merge_runs(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), new_workspace(spark, "warc")))
    order = [r.url_key for r in index.orderBy("range", "nth").collect()]
    assert order == sorted(order) and len(order) == 5
    rows = {r.page_id: r for r in warc.read_captures(index).collect()}
    for page_id, _, html in pages[:-1]:
        payload = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: r.refers_to for i, r in rows.items()} == {1: big + 3, 2: None, 3: big + 3, big + 1: None, big + 3: None}


def test_archives_take_any_address(spark):
    """Made-up addresses with white space and odd characters in every part."""
    urls = ["http://a b.org/x", "http://a\tb.org:8080/", " http://c.org/ y ", "http://é.org/\n", "//", "http://[::1]/ z", "\u3000", "http://d.org/?q= 1#f g"]
    assert not any(re.search(r"\s", warc.url_key(u)) for u in urls)
    pages = spark.createDataFrame([(i, u, u) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rows = warc.read_captures(warc.merge_runs(warc.write_archives(pages, new_workspace(spark, "warc")))).collect()
    assert {r.page_id: r.payload_digest for r in rows} == {i: hashlib.sha1(u.encode()).hexdigest() for i, u in enumerate(urls)}


def test_archives_store_every_payload_of_a_repeated_id(spark):
    a, b, c = ("<p>" + x * 1200 for x in "abc")
    pages = [(1, "http://a.org/", a), (1, "http://a.org/", b), (2, "http://b.org/", a), (3, "http://c.org/", c), (3, "http://c.org/", c), (4, "http://d.org/", c)]
    index = warc.merge_runs(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), new_workspace(spark, "warc")))
    rows = warc.read_captures(index).collect()
    sha = lambda html: hashlib.sha1(html.encode()).hexdigest()
    assert sorted((r.page_id, r.payload_digest) for r in rows) == sorted((i, sha(html)) for i, _, html in pages)
    assert {r.payload_digest for r in rows if r.record_type == "response"} == {sha(a), sha(b), sha(c)}


def test_loser_tree_merges_in_order():
    rng = random.Random(4)
    for n in range(12):
        runs = [sorted(str(rng.randrange(50)) for _ in range(rng.randrange(6))) for _ in range(n)]
        assert list(warc.LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_fingerprints_locate_edits(spark):
    rows = [("a\nb\n\nc\nd", "a\nb\n\nc\nX", [(1, 1)]), ("a", "a", []), (None, "", []), ("a\n\nb", "a", [(1, 0)])]
    df = spark.createDataFrame([r[:2] for r in rows], "a string, b string").select(
        fingerprints.changed_paragraphs(F.col("a"), F.col("b")).alias("places"),
        fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))).alias("like"))
    got = df.collect()
    assert [[tuple(p) for p in r.places] for r in got] == [r[2] for r in rows]
    assert [r.like == 1.0 for r in got] == [False, True, True, False]


def test_likeness_survives_a_word_put_in_front(spark):
    text = " ".join(f"word{i}" for i in range(400))
    a, b = (fingerprints.fingerprint(F.col(c)) for c in "ab")
    rows = spark.createDataFrame([(text, "new " + text), (text, text.replace("word9 ", "")), (text, text.upper())], "a string, b string")
    first, second, other = (r[0] for r in rows.select(fingerprints.likeness(a, b)).collect())
    assert 0.95 < first < 1 and 0.95 < second < 1 and other == 0


def test_classifier_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out = classifier.quality_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right, n = held_out.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count(F.lit(1))).first()
    assert right / n > 0.97
    assert classifier.score([None, ""], classifier.fit(spark.createDataFrame([], "doc_id long, text string, label int"))).tolist() == [0.5, 0.5]


def test_pipeline_keeps_clean_texts_without_an_id_of_their_own(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(100)) for x in "abcd")
    rows = [(1, a), (2, b), (2, c), (3, b + " more"), (None, d), (None, a)]
    kept = pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "").collect()
    assert sorted(r.text for r in kept) == [a, b, c, d] and len({r.doc_id for r in kept} - {None}) == 4


def test_pipeline_keeps_columns_and_packs(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert pipeline.run(spark, folder).where("length > 0").count() > 0
