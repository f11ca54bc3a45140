"""Operators over whole corpora against exhaustive versions, on rows made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from filingweave.llm import language_id, near_duplicates, resampling, vector_graph


def _copies(groups: int, size: int, edits: int) -> list[str]:
    """Invented documents: each group is a text and copies of it with some words replaced."""
    rng, out = random.Random(7), []
    for g in range(groups):
        words = [f"w{rng.randrange(900)}" for _ in range(120)]
        for _ in range(size):
            copy = list(words)
            for _ in range(rng.randrange(edits)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(900)}"
            out.append(" ".join(copy))
    return out


def _components(texts: list[str | None], shingle: int, percent: int) -> list[int]:
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("crowded", [False, True])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, crowded):
    if crowded:  # small limits send the same documents through the paths for large groups
        monkeypatch.setattr(near_duplicates, "NODE_ROWS", 6)
        monkeypatch.setattr(near_duplicates, "CLUSTER_ROWS", 8)
        monkeypatch.setattr(near_duplicates, "TASK_LINKS", 40)
    texts = [*_copies(3, 30, 7), None, "", "one two", "ONE two", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, shingle=3, percent=85).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == _components(texts, 3, 85)
    assert got[90]["n_shingles"] == 0 and got[92]["n_shingles"] == 1


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    first, copy, other, third = *_copies(1, 2, 2), *_copies(2, 1, 1)[1:], "a text of its own without an id"
    rows = [(1, first), (1, first), (2, copy), (3, first), (3, other), (3, other), (None, third), (4, third + " and more of it")]
    got = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(got) == 4 and len({r["text"] for r in got} & {first, copy}) == 1
    assert {(3, other), (None, third), (4, third + " and more of it")} < {tuple(r) for r in got}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_nearest_vectors_reach_the_recall_and_rank_ties_by_key(spark):
    rng = np.random.RandomState(5)
    vectors = rng.normal(size=(3_000, 24))
    vectors[1_000:1_300] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5_000, None), (5_001, [0.0] * 24), (5_002, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    index = vector_graph.build_index(table)
    got = vector_graph.search(index, table.where("vec_id % 100 = 0")).toPandas()
    assert got[got["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == [1_000, 1_001, 1_002, 1_003, 1_004]
    unit, hits, asked = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0, range(0, 3_000, 100)
    for i in asked:
        score = np.round(unit @ unit[i], 12)
        score[i] = -2
        hits += len(set(np.lexsort((np.arange(3_000), -score))[:5]) & set(got[got["query_id"] == i]["vec_id"]))
    assert hits >= 0.9 * 5 * len(asked)


def test_language_evidence_on_held_out_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    profiles = language_id.fit_profiles(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1")
    got = language_id.identify(held_out, profiles, host="source").join(held_out, "doc_id")
    assert got.where("language = lang").count() >= 0.95 * got.count()


def test_rare_languages_have_a_profile(spark):
    rows = [(f"the cat and the dog {i}", "en") for i in range(3_000)] + [("de kat en de hond", "nl"), (None, "fr"), ("x", None)]
    profiles = language_id.fit_profiles(spark.createDataFrame(rows, "text string, lang string"), sample=20)
    assert profiles.languages == ("en", "nl")


def test_declaration_and_host_decide_where_the_text_does_not(spark):
    texts = [("the cat and the dog", "en", "a"), ("der hund und die katze", "de", "b")] * 40
    rows = [(i, *t) for i, t in enumerate(texts)] + [(100, "x1", "de", "b"), (101, None, "de", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    got = {r["doc_id"]: r for r in language_id.identify(
        docs, language_id.fit_profiles(docs.where("doc_id < 80")), declared="lang", host="host").collect()}
    assert got[100]["language"] == "de" and not got[101]["kept"]


def test_text_in_no_known_language_is_not_kept(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(3)
    # Made up for this test: random letters; the other texts open the Universal Declaration of Human Rights.
    unknown = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=300)) for _ in range(5)] + [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
        "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。"]
    known = ["All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience.",
             "Alle Menschen sind frei und gleich an Würde und Rechten geboren. Sie sind mit Vernunft und Gewissen begabt.",
             "The order 4734663219866878 has the key 40d78a45c418324758e099eb7cb89bc0f5fa9f62d1", "Yes."]
    rows = [(-1 - i, text, lang) for i, text in enumerate(unknown + known) for lang in [None if i % 2 else "en"]]
    mixed = docs.unionByName(spark.createDataFrame(rows, docs.schema))
    got = language_id.identify(mixed, language_id.fit_profiles(mixed), declared="lang").toPandas().set_index("doc_id")
    assert not got.loc[[-1 - i for i in range(len(unknown))], "kept"].any()
    assert got.loc[[-1 - i for i in range(len(unknown), len(rows))], "kept"].all()
    written = docs.where("trim(text) != ''").toPandas()["doc_id"]
    assert got.loc[written, "kept"].all()


def test_resampling_prefers_wanted_text(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    got = resampling.importance(docs, labels.where("quality = 1 AND doc_id % 2 = 0"), 0.85)
    assert got.where("kept").count() == -(-85 * docs.count() // 100)
    held_out = got.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert held_out[held_out["quality"] == 1]["kept"].mean() > 0.9 and held_out[held_out["quality"] == 0]["kept"].mean() < 0.2


def test_cut_of_largest_is_exact_with_ties(spark):
    values = [float(i % 50) for i in range(3_000)]
    table = spark.createDataFrame(list(enumerate(values)), "key long, value double")
    order = sorted((-v, k) for k, v in enumerate(values))
    for place in (1, 777, 3_000):
        value, key = order[place - 1]
        assert resampling.cut_of_largest(table, place, bins=7, few=100) == (-value, key)
    assert resampling.cut_of_largest(table, 3_001) is None


def test_pages_of_one_template_do_not_all_meet(spark, monkeypatch):
    """Pages that share a template, but aren't near copies, cost work in proportion to their number."""
    monkeypatch.setattr(near_duplicates, "CLUSTER_ROWS", 40)
    sent, confirmed = [], near_duplicates._confirmed

    def counted(rows, *settings):
        sent.append(rows.count())
        return confirmed(rows, *settings)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    rng, template = random.Random(4), " ".join(f"t{k}" for k in range(120))
    pages = [f"{template} " + " ".join(f"u{rng.randrange(10 ** 6)}" for _ in range(30)) for _ in range(600)]
    rows = [(k, f"{p} end") for k, p in enumerate([*pages, pages[7], pages[300]])]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r["doc_id"] for r in found.where("NOT kept").collect()} == {600, 601}
    assert sum(sent) < len(pages)


def test_stages_keep_columns_of_any_name(spark):
    rows = [(k, t, 7, 8, 9) for k, t in enumerate([*_copies(1, 2, 1), "another text altogether"])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, key int, gone int, rows int")
    found = corpus_pipeline.one_of_each(spark, frame, "")
    assert found.columns == frame.columns and {tuple(r)[2:] for r in found.collect()} == {(7, 8, 9)} and found.count() == 2


def test_vectors_of_one_direction_tie(spark):
    """Equal cosines go to the smaller keys, however long the vectors are."""
    rng = np.random.RandomState(1)
    centre = rng.randn(8)
    rows = [(k, (centre * (1 + k % 7) / 3).tolist()) for k in range(40)] + [(100 + k, rng.randn(8).tolist()) for k in range(60)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_graph.search(vector_graph.build_index(frame), frame.where("vec_id IN (3, 39)")).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in found] == [0, 1, 2, 4, 5, 0, 1, 2, 3, 4]
