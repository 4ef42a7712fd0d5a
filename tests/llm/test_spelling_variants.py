"""Near words found through the letter-count trie, against all pairs of small word lists."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from latchart.llm import spelling_variants as variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def word_list(letters: str, count: int) -> list[str]:
    rng = random.Random(1)
    return sorted({"".join(rng.choices(letters, k=rng.randint(5, 8))) for _ in range(count)} | {"a" * 3000, "a" * 3001, "a" * 2999 + "b"})


@pytest.mark.parametrize("leaf", [1, 64, 10_000])
@pytest.mark.parametrize("letters", ["ab", "aeztéÄÿ"])
def test_search_finds_every_pair_once(monkeypatch, leaf, letters):
    monkeypatch.setattr(variants, "LEAF_WORDS", leaf)
    words = word_list(letters, 500)
    own, other = variants.near_pairs(pa.array(words), np.full(len(words), -1), 0)
    found = list(zip(own.tolist(), other.tolist(), strict=True))
    assert len(set(found)) == len(found)
    assert set(found) == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if near(a, b)}


@pytest.mark.parametrize("branch", [20, 1000])
def test_branches_spread_over_tasks_lose_and_repeat_nothing(spark, monkeypatch, branch):
    monkeypatch.setattr(variants, "BRANCH_WORDS", branch)
    words = word_list("aeiéxz", 400)
    counts = {w: 1 + i % 9 for i, w in enumerate(words)}
    found = {x.word: x for x in variants.near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    for word in words:
        around = [x for x in words if near(word, x)]
        assert (found[word].n_near if word in found else 0) == len(around)
        if around:
            best = min(around, key=lambda x: (-counts[x], x))
            assert (found[word].form, found[word].form_n) == (best, counts[best])


def test_forms_are_followed_to_the_root(spark):
    texts = ["Kolour colour colour", "colour, colour-color! color\tcolor", *["colors"] * 8, "color's kolour KOLOUR", None, "", "ÀÀÀÀÀ ààààà"] + ["colour color color"] * 3
    rows = spark.createDataFrame([(x, "own", 1) for x in texts], "text string, word string, n long")
    found = {x.word: (x.form, x.root, x.n, x.n_near, x.form_n) for x in variants.spelling_variants(rows).collect()}
    assert found == {
        "kolour": ("colour", "colour", 3, 1, 7),
        "colour": (None, "colour", 7, 2, None),
        "color": (None, "color", 10, 2, None),
        "colors": (None, "colors", 8, 1, None),
    }
    assert variants.spelling_variants(rows.limit(0)).count() == 0
