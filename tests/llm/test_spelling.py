"""Spelling variants against a comparison of every word with every other, on words made up for these tests."""

from __future__ import annotations

import random

import pytest

from filingweave.llm import spelling


def _distance_is_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _words() -> dict[str, int]:
    """Invented words and versions of them with letters lost, added, replaced or swapped."""
    rng, letters, out = random.Random(11), "abcdefgpqéñ", {}
    for _ in range(60):
        word = "".join(rng.choice(letters) for _ in range(rng.choice([7, 8, 9, 12, 31, 32, 33, 70])))
        out[word] = rng.choice([5_000, 400, 40])
        for _ in range(6):
            at, new = rng.randrange(len(word)), rng.choice(letters)
            other = rng.choice([word[:at] + word[at + 1:], word[:at] + new + word[at:], word[:at] + new + word[at + 1:],
                                word[:at] + word[at:at + 2][::-1] + word[at + 2:]])
            out.setdefault(other, rng.choice([2, 4, 40, 400]))
    return out | {"a" * 40: 9, "a" * 41: 90, "a" * 300: 3, "a" * 299: 30}


@pytest.mark.parametrize("part", [20_000, 40])
def test_variants_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART_WORDS", part)
    monkeypatch.setattr(spelling, "STATES", 500)
    counts = _words()
    near = {w: [v for v in counts if v != w and _distance_is_one(v, w)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)).collect()
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found} == {
        w: (n, len(near[w]), form[w], form[w] and counts[form[w]], root(w)) for w, n in counts.items()}
    assert len(found) == len(counts) and any(form[f] for f in form.values() if f)


def test_words_are_whole_runs_in_lower_case(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 1)
    texts = ["Naïvement-NAÏVEMENT naÏvement", "x1longestword_Shorter", None, "", "longestword" + "b" * 50_000]
    found = spelling.word_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r["word"]: r["n"] for r in found.collect()} == {
        "naïvement": 1, "naÏvement": 2, "longestword": 1, "shorter": 1, "longestword" + "b" * 50_000: 1}


def test_an_empty_table_has_no_words(spark):
    assert spelling.variants(spelling.word_counts(spark.createDataFrame([], "text string"))).isEmpty()
