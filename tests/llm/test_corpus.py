"""The corpus operators against brute force and held-out rows, with odd rows.

All texts are made up for these tests.
"""

import collections
import math
import os
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tiffin.llm import language, mixing, near_copies, nearest, passages, personal_data, phrases, quality, shards, store, toxicity

WORDS = [a + b + c for a in "bdfglm" for b in "aeiou" for c in ("n", "r", "st", "l")]


def prose(n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, empty texts, nulls and a long text."""
    shared = prose(60, 1)
    rows = [(i, prose(40 + i, 100 + i)) for i in range(20)]
    rows += [(30 + i, f"{prose(20, i)} {shared}  {prose(15, 50 + i)}") for i in range(4)]
    rows += [(40, rows[5][1]), (41, rows[19][1]), (42, rows[19][1] + " end"), (43, prose(70, 8)), (44, prose(70, 8).upper())]
    rows += [(50, ""), (51, None), (52, " \n"), (53, "Ünï 🙂 one"), (54, prose(30_000, 9)), (55, "one")]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, first string, regions int")


def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_repeated_passages_match_brute_force(docs):
    source, first = texts(docs), {}
    for i in sorted(source):
        words = spaced(source[i])
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    for row in passages.remove_repeated_passages(docs).collect():
        words, gone = spaced(source[row.doc_id]), set()
        for k in range(len(words) - 49):
            if first[tuple(words[k : k + 50])] < row.doc_id:
                gone |= set(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (row.n_words, row.n_removed, row.text) == (len(words), len(gone), kept)


def test_repeated_passages_leave_rows_without_id_alone(spark):
    shared = prose(60, 1)
    rows = [(1, shared), (None, shared), (2, f"{shared} end")]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: (r.n_removed, r.text) for r in found} == {1: (0, shared), None: (0, shared), 2: (60, "end")}


def test_outlines_keep_every_similar_pair():
    numbers = np.random.default_rng(1)
    for n in (1, 5, 40, 700, 5000):
        base = numbers.integers(0, 1 << 63, 2 * n, np.uint64)
        changed = np.r_[base[: n - n // 10], base[n : n + n // 10]]
        other = numbers.integers(0, 1 << 63, n, np.uint64)
        sets = [base[:n], changed, other, base[: math.ceil(n * 0.8)]]
        at = np.r_[0, np.cumsum([len(s) for s in sets])]
        kept = near_copies.with_partner(np.diff(at), near_copies.outlined(np.concatenate(sets), at), Fraction("0.8"))
        assert kept[[0, 1, 3]].all()
        assert not kept[2] or n < 40


def test_a_short_set_does_not_make_long_ones_alike():
    numbers = np.random.default_rng(2)
    sets = [numbers.integers(0, 1 << 63, n, np.uint64) for n in (9000, 10, 9100)]
    sets += [np.r_[sets[0][:8900], sets[2][:100]]]
    at = np.r_[0, np.cumsum([len(s) for s in sets])]
    kept = near_copies.with_partner(np.diff(at), near_copies.outlined(np.concatenate(sets), at), Fraction("0.8"))
    assert not kept[1] and not kept[2] and kept[0] == kept[3] > 0


def test_similar_sets_share_one_of_few_first_shingles():
    numbers = np.random.default_rng(3)
    for n in (1, 4, 5, 9, 100, 1001):
        base, other = np.unique(numbers.integers(0, 1 << 63, n, np.uint64)), numbers.integers(0, 1 << 63, n, np.uint64)
        frequent = np.sort(base[: n // 2])
        changed = n // 9
        sets = [base, np.sort(np.r_[base[changed:], other[:changed]]), base[n // 5 :]]
        at = np.r_[0, np.cumsum([len(s) for s in sets])]
        found, doc = near_copies.first_shingles(np.concatenate(sets), at, Fraction("0.8"), frequent, np.arange(1, len(frequent) + 1))
        first = [set(found[doc == i].tolist()) for i in range(3)]
        assert [len(f) for f in first] == [len(s) // 5 + 1 for s in sets]
        assert first[0] & first[1] and first[0] & first[2]


@pytest.mark.parametrize(("size", "similarity"), [(3, "0.9"), (5, "0.8"), (2, "1")])
def test_near_copies_match_brute_force(docs, size, similarity):
    sets = {}
    for i, text in texts(docs).items():
        words = spaced(text.lower())
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and len(sets[i] & sets[j]) >= float(similarity) * len(sets[i] | sets[j]) - 1e-9:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, size, similarity).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_equal_sets_of_many_tasks_enter_a_region_once(spark):
    """Made-up texts: copies of one, read by eight tasks, and one edited copy."""
    words = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(words)) for i in range(10, 90)] + [(5, " ".join(words[:-1] + ["other"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    members = near_copies._regions(docs, 5, Fraction("0.8"), 4).distinct().collect()
    assert len({r.doc_id for r in members}) == 2 and 5 in {r.doc_id for r in members}
    assert {r.component_id for r in near_copies.near_copies(docs).collect()} == {5}


def test_common_passage_does_not_gather_its_documents(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SAMPLED", 1, raising=False)
    shared = prose(24, 1)
    rows = [(i, f"{prose(40, 2 * i)} {shared} {prose(40, 2 * i + 1)}") for i in range(1000)]
    members = near_copies._regions(spark.createDataFrame(rows, "doc_id long, text string"), 5, Fraction("0.8"), 8).distinct()
    sizes = collections.Counter(r.region for r in members.collect())
    assert max(sizes.values(), default=0) < 50


def edited(text, edits, pick):
    words = text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = pick.choice(WORDS)
    return " ".join(words)


def test_large_regions_are_split_and_keep_their_links(spark, monkeypatch):
    pick, texts = random.Random(3), [prose(100, 1)]
    texts += [edited(texts[0], pick.randrange(1, 7), pick) for _ in range(100)]
    for _ in range(60):
        texts.append(edited(texts[-1], 1, pick))
    order = pick.sample(range(len(texts)), len(texts))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (texts[i].split() for i in order)]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    sizes, links = [], near_copies._links

    def counted(members, *others):
        sizes.append(members.groupBy("region").count().agg({"count": "max"}).first()[0])
        return links(members, *others)

    monkeypatch.setattr(near_copies, "_links", counted)
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 20 * (96 + near_copies.DOCUMENT_SHINGLES))
    docs = spark.createDataFrame([(k, texts[i]) for k, i in enumerate(order)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_copies.near_copies(docs).collect()} == dict(enumerate(group))
    assert len(sizes) == 2 and max(sizes) < 80


def test_phrases_match_brute_force(spark, docs):
    source = texts(docs)
    items = [("a", " ".join(spaced(source[30])[25:45])), ("b", "ONE"), ("c", None), ("d", "no such words"), ("a", " ".join(spaced(source[3])[:10]))]
    found = phrases.contamination(docs, spark.createDataFrame(items, "item_id string, text string"))
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    for row in found.collect():
        words, hit, names = split(source[row.doc_id]), set(), set()
        for name, text in items:
            wanted = split(text or "")
            for k in range(max(1, len(wanted) - 9) if wanted else 0):
                window = wanted[k : k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(name)
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(names))


def test_phrases_are_found_without_storing_more_than_counts(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(phrases, "stored", lambda df, **options: tables.append(store.stored(df, **options)) or tables[-1])
    docs = spark.createDataFrame([(k, prose(2000, k)) for k in range(40)], "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(prose(2000, 3).split()[50:70]))], "item_id string, text string")
    assert [(r.doc_id, r.n_hit) for r in phrases.contamination(docs, items).where("n_hit > 0").collect()] == [(3, 20)]
    size = sum(os.path.getsize(f.removeprefix("file:")) for table in tables for f in table.inputFiles())
    assert size < 0.2 * sum(len(r.text) for r in docs.collect())


def test_phrases_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 20)
    docs = spark.createDataFrame([(k % 9, prose(60, k)) for k in range(10)], "doc_id long, text string")
    items = spark.createDataFrame([(k, " ".join(prose(60, k).split()[:15])) for k in range(8)], "item_id long, text string")
    found = sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in phrases.contamination(docs, items).collect())
    assert found == sorted((k % 9, 60, 15 if k % 9 < 8 else 0, [str(k % 9)] if k % 9 < 8 else []) for k in range(10))


def test_stored_index_is_read_in_small_parts(spark):
    words = F.transform(F.sequence(F.lit(0), F.lit(299_999)), lambda k: F.substring(F.md5((k * 16 + F.col("id")).cast("string")), 1, 6))
    docs = spark.range(0, 16, 1, 1).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    parts = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in phrases.index_words(docs).inputFiles()]
    assert sum(p.num_rows for p in parts) == 16
    assert max(p.row_group(k).num_rows for p in parts for k in range(p.num_row_groups)) <= 5


def test_stages_reject_rows_without_id_too(spark, scratch):
    copied, leaked, own = prose(80, 1), prose(80, 2), prose(80, 3)
    spark.createDataFrame([("a", " ".join(leaked.split()[20:40]))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, copied), (7, f"{copied} end"), (3, copied), (None, leaked), (5, leaked + " end"), (None, own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.keep_one_copy(spark, docs, scratch)
    assert {tuple(r) for r in once.collect()} == {(3, copied), (5, leaked + " end"), (None, own)}
    clean = corpus_pipeline.drop_leaked(spark, docs, scratch)
    assert collections.Counter(tuple(r) for r in clean.collect()) == collections.Counter([rows[0], rows[1], rows[2], rows[5]])


def test_proximity_allows_words_out_of_place(spark):
    index = phrases.index_words(spark.createDataFrame([(1, "red big old house"), (2, "house")], "doc_id long, text string"))
    item = spark.createDataFrame([(7, "red old house")], "item_id long, text string")
    assert phrases.find_phrases(index, item).count() == 0
    assert [r.doc_id for r in phrases.find_phrases(index, item, slop=1).collect()] == [1]


def test_top_products_match_brute_force(spark):
    pick = random.Random(4)
    rows = [(i, [pick.uniform(-1, 1) for _ in range(6)]) for i in range(60)] + [(60, None), (61, [None] * 6), (62, [float("nan")] * 6), (63, [0.5] * 6), (64, [0.5] * 6)]
    found = collections.defaultdict(list)
    for r in nearest.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", k=5).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    import numpy as np

    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)) for i, v in rows if i not in (60, 61, 62)}
    for q in (0, 20, 40):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert sorted(found[q]) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert set(found) == {0, 20, 40}


def test_personal_data_keeps_checked_spans(spark):
    text = "é🙂 mail a.b@c.example.com, call +1 (980) 555-6268, 10.0.0.999 or 10.0.0.1; card 4111 1111 1111 1111"  # made up
    long = "a" * 50_000 + "@" + "b." * 20_000 + "b"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, long)], "doc_id long, text string")
    found = {r.doc_id: [s for s in r.spans if s.passes] for r in personal_data.personal_data(rows).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[1]] == [("email", "a.b@c.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (980) 555-6268")]
    assert (found[2], found[3]) == ([], [])
    assert [(s.start, s.end) for s in found[4]] == [(0, len(long))]


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 17)), None if i % 5 == 4 else f"s{i % 5}") for i in range(900)] + [(901, None, "s1"), (902, "", "s9")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    source, taken, target = {r[0]: r[2] for r in rows}, collections.Counter(), {}
    for r in found:
        assert r.taken == r.copies * r["size"] <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in found))
    assert all(abs(taken[s] - target[s]) <= 9 for s in target)
    assert sorted(found) == sorted(mixing.mix(docs).collect())


def test_cuts_are_the_smallest_possible():
    pick = random.Random(2)
    for _ in range(50):
        sizes = [pick.choice([0, 1, 5, 40]) for _ in range(9)]
        ends = [0, *shards.cuts(sizes, 3)]
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(10) for b in range(a, 10))
        assert ends[-1] == 9 or not sum(sizes[ends[-1] :])
        assert max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:], strict=False)) == best


def test_shards_keep_equal_texts_together(docs):
    source, places, slots = texts(docs), {}, collections.defaultdict(list)
    for r in shards.shard(docs, 4).collect():
        assert places.setdefault(source[r.doc_id], r.shard) == r.shard
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_classifiers_on_held_out_rows(spark):
    rows = [(i, prose(30, i) + (". you rotter" if i % 4 == 0 else ".") + (" !!! ###" * 9 if i % 3 == 0 else "")) for i in range(400)] + [(998, None), (999, "")]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, toxicity int")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 3 > 0)) for i in range(200)] + [(300, None, None)], "doc_id long, toxic int, quality int")
    toxic = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    good = {r.doc_id: r.quality for r in quality.score_quality(docs, labels).collect()}
    assert all((toxic[i].toxicity >= 0.3) == (i % 4 == 0) for i in range(200, 400))
    assert all((good[i] >= 0.7) == (i % 3 > 0) for i in range(200, 400))
    spot = toxic[200].toxic_sentences[0]
    assert "rotter" in rows[200][1][spot.start : spot.end]
    assert toxic[998].toxicity == toxic[999].toxicity == 0


def test_languages_on_held_out_rows(spark):
    rows = [(i, prose(20, i) if i % 2 else prose(20, i)[::-1], "ab"[i % 2]) for i in range(200)] + [(900, None, None), (901, "12 !", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.lang_score) for r in language.identify_languages(docs, docs.where("doc_id < 100")).collect()}
    assert sum(found[i][0] == "ab"[i % 2] for i in range(100, 200)) >= 97
    assert found[900] == found[901] == ("und", 0.0)


def test_empty_tables(spark, docs):
    none = docs.limit(0).withColumn("source", docs["first"])
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    results = [
        toxicity.score_toxicity(none, labels),
        quality.score_quality(none, labels),
        passages.remove_repeated_passages(none),
        near_copies.near_copies(none),
        phrases.contamination(none, spark.createDataFrame([], "item_id long, text string")),
        personal_data.personal_data(none),
        mixing.mix(none),
        shards.shard(none),
        nearest.top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), "vec_id = 0"),
    ]
    assert [r.count() for r in results] == [0] * len(results)
