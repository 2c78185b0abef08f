"""Operators that compare or count rows, against brute force."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from twinrecon.llm import fingerprints, language, mixing, near_duplicates, neighbours, sharding
from twinrecon.llm.tables import probably_wanted, without_keys


def varied_copies(seed=5):
    """Prose of invented words with near copies, exact copies and short texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(30, 120))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 8)):
            copy = list(base)
            for at in rng.sample(range(len(copy)), rng.randint(0, 3)):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts + ["one two", "One, two!", "two one", "", " ", None]


def test_near_duplicates_equal_brute_force(spark):
    texts = varied_copies()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        words = [w.strip(",!").lower() for w in (text or "").split()]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {()})
    links, group = Counter(), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    found = near_duplicates.near_duplicates(docs).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in found} == {(i, group[i], links[i]) for i in range(len(texts))}
    kept = near_duplicates.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 7)
    test_near_duplicates_equal_brute_force(spark)


def test_near_duplicates_of_odd_documents(odd_docs, no_docs):
    found = near_duplicates.near_duplicates(odd_docs).collect()
    assert Counter((r.doc_id, r.n_links) for r in found)[(1, 1)] == 2
    assert {r.class_id for r in found if r.doc_id in (2, 3, 6)} == {2}
    kept = near_duplicates.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 2, None, 4, 5])
    assert near_duplicates.keep_one_of_each(no_docs).count() == 0


def test_filter_keeps_all_wanted_rows_and_few_others(spark):
    rows, wanted = spark.range(20_000).withColumn("text", F.lit("x")), spark.range(0, 20_000, 7)
    kept = [r.id for r in probably_wanted(rows, wanted, "id").collect()]
    assert set(range(0, 20_000, 7)) <= set(kept) and len(kept) < 3_000
    assert probably_wanted(rows, wanted.limit(0), "id").count() == 0
    assert sorted(r.id for r in without_keys(rows, wanted, "id").collect()) == [i for i in range(20_000) if i % 7]
    assert without_keys(rows, wanted.limit(0), "id").count() == 20_000


def test_prefixes_shorten_with_similarity():
    lengths = [near_duplicates.prefix_length(s, 0.999) for s in (0.6, 0.8, 0.95)]
    assert lengths == sorted(lengths) and lengths[0] < lengths[2]


def test_mix_reaches_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice("aaaaaabbc")) for i in range(3000)] + [(3000, "x y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mixing.mix_report(docs).toPandas().merge(docs.select("doc_id", "source").toPandas())
    total = report["size"].sum()
    sources = report.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    # By weight 5, 2, 1, 5: the source without name stops at three times its two words.
    assert sources.target[sources.target.index.isna()].iloc[0] == 6
    assert abs(sources.target.sum() - total) < 1e-6 * total
    assert (sources.target <= 3 * sources["size"] + 1e-9).all()
    assert (abs(sources.taken - sources.target) <= 80).all()
    assert (report.taken <= 3 * report["size"]).all()
    again = mixing.mix_report(docs.repartition(5)).toPandas()
    assert again.sort_values("doc_id").taken.tolist() == report.sort_values("doc_id").taken.tolist()
    mixed = mixing.mix_documents(docs).select(mixing.word_count(F.col("text")).alias("n")).agg(F.sum("n")).first()[0]
    assert mixed == report.taken.sum()


def test_mix_odd_documents(odd_docs, no_docs):
    report = mixing.mix_report(odd_docs).collect()
    assert len(report) == odd_docs.count()
    assert {r.taken for r in report if r.size == 0} == {0}
    assert mixing.mix_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix_report(no_docs).count() == mixing.mix_documents(no_docs).count() == 0


def check_shards(rows, shards):
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    counts = [len(places[s]) for s in range(shards)]
    assert set(places) <= set(range(shards)) and max(counts) - min(counts) <= 1


def test_shards_keep_copies_together(spark):
    rng = random.Random(7)
    texts = [f"text {i}" for i in range(600)] + [f"copy {rng.randrange(60)}" for _ in range(200)] + ["hot"] * 400
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.assign_shards(docs).collect()
    check_shards(rows, 8)
    assert all(r.size == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in rows)
    where = defaultdict(set)
    for r in rows:
        where[texts[r.doc_id]].add(r.shard)
    split = [t for t, s in where.items() if len(s) > 1 and t != "hot"]
    assert len(split) <= 3 and len(where["hot"]) <= 5


def test_full_shards_keep_copies_together(spark):
    for unlinked in (0, 40):
        texts = [f"pair {i // 2}" for i in range(1600)] + [f"text {i}" for i in range(unlinked)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        rows = sharding.assign_shards(docs).collect()
        check_shards(rows, 8)
        where = defaultdict(set)
        for r in rows:
            where[texts[r.doc_id]].add(r.shard)
        assert sum(len(s) > 1 for s in where.values()) <= 7


def test_shards_without_unlinked_documents(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "same") for i in range(101)], "doc_id long, text string")
    check_shards(sharding.assign_shards(docs).collect(), 8)
    check_shards(sharding.assign_shards(odd_docs).collect(), 8)
    assert sharding.assign_shards(no_docs).count() == 0


def test_neighbours_find_most_of_the_nearest(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((1500, 24))
    vectors[1400:] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2050, [0.0] * 24), (2100, [float("nan")] * 24), (2150, [1.0]), (None, vectors[0].tolist()), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    assert sorted(found) == list(range(0, 1500, 50))
    for query, near in found.items():
        scores = unit @ unit[query]
        best = [i for i in np.lexsort((np.arange(1500), -np.round(scores, 12))) if i != query][:5]
        hits += len({i for i, _ in near} & set(best))
        assert len(near) == 5 and np.allclose([s for _, s in near], scores[[i for i, _ in near]])
    assert hits >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[1450]] == [3, 1400, 1401, 1402, 1403]


def test_neighbours_of_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 2)]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_fingerprints_compare_with_the_next_id(spark):
    rng = random.Random(9)
    texts = {i * 3: "".join(rng.choices("abcdé ", k=rng.randint(0, 60))) for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    ids = sorted(texts)
    found = {r.doc_id: r for r in fingerprints.compare_with_next(docs, fingerprints.second_half_from_next).collect()}
    assert sorted(found) == ids
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        edited = fingerprints.second_half_from_next(texts[i], texts[following])
        own, other = fingerprints.fingerprint(texts[i]), fingerprints.fingerprint(texts[following])
        assert (found[i].edited, found[i].fingerprint, found[i].n_chars) == (edited, own, len(texts[i]))
        assert found[i].near_next == fingerprints.likeness(own, other)
    assert fingerprints.likeness(own, own) == 1


def test_fingerprints_of_odd_documents(spark, odd_docs, no_docs):
    found = fingerprints.compare_with_next(odd_docs, fingerprints.second_half_from_next).collect()
    assert len(found) == odd_docs.count()
    assert [r.near_next for r in found if r.doc_id is None] == [None]
    assert fingerprints.compare_with_next(no_docs, fingerprints.second_half_from_next).count() == 0
    single = fingerprints.compare_with_next(odd_docs.where("doc_id = 5"), fingerprints.second_half_from_next).collect()
    assert [r.near_next for r in single] == [1.0]


ENGLISH = "the and of to in is that with for was on are this have from they which one you had not but what all were when there can said"
FRENCH = "le la les des est dans pour que qui une sur avec pas plus par sont cette comme mais nous vous leur aussi être fait deux même"


def prose(words, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words.split(), k=rng.randint(4, 40))) for _ in range(n)]


def test_languages_of_unseen_texts(spark, odd_docs, no_docs):
    train = [(t, "en") for t in prose(ENGLISH, 60, 1)] + [(t, "fr") for t in prose(FRENCH, 60, 2)] + [(None, "fr"), ("x", None)]
    model = language.fit_languages(spark.createDataFrame(train, "text string, lang string"))
    assert model.languages == ("en", "fr")
    tests = [(i, t, "en") for i, t in enumerate(prose(ENGLISH, 50, 3))] + [(100 + i, t, "fr") for i, t in enumerate(prose(FRENCH, 50, 4))]
    docs = spark.createDataFrame(tests, "doc_id long, text string, truth string")
    found = {r.doc_id: r.language for r in language.identify_languages(docs, model).collect()}
    assert sum(found[i] == truth for i, _, truth in tests) >= 98
    answers = {r.doc_id: r for r in language.identify_languages(odd_docs, model, host_col="source").collect()}
    assert {answers[i].language for i in (2, 3, 6)} == {"und"} and answers[3].probability == 0
    kept = language.keep_identified(odd_docs, model, host_col="source")
    assert kept.columns == odd_docs.columns and not {2, 3, 6} & {r.doc_id for r in kept.collect()}
    assert language.identify_languages(no_docs, model).count() == 0
    untaught = language.fit_languages(no_docs)
    assert {r.language for r in language.identify_languages(odd_docs, untaught).collect()} == {"und"}


def test_markup_address_and_host_decide_unclear_texts(spark):
    model = language.LanguageModel(("en", "fr"), np.full((3, language.BUCKETS), -9.0))
    pages = [(1, '<html lang="fr"><p>ok</p>', None), (2, "ok", "https://x.example.fr/a"), (3, "ok", None)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, url string")
    found = {r.doc_id: r.language for r in language.identify_languages(docs, model, url_col="url").collect()}
    assert found == {1: "fr", 2: "fr", 3: "und"}


def test_tiny_and_huge_vectors_are_found():
    directions = np.random.default_rng(8).standard_normal((300, 8))
    plain = neighbours.search_block(directions, directions[:5], 3)
    for scale in (2.0**-900, 2.0**900):
        for (rows, cosines), (others, same) in zip(neighbours.search_block(directions * scale, directions[:5], 3), plain):
            assert rows.tolist() == others.tolist() and cosines.tolist() == same.tolist()
