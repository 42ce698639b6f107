"""Runs against trying every period at every word. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

pytest.importorskip("paleoframe.llm")
from paleoframe.llm import periodic_runs


def runs_by_trying(words: list) -> list[tuple[int, int, int]]:
    found = []
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            n = end - start + p
            inside = any(s <= start and start + n <= s + m and p % q == 0 for s, m, q in found)
            if end > start and n >= max(6, 4 * p) and not inside:
                found.append((start, n, p))
            start = end + 1
    return sorted(found)


def test_lyndon_lengths():
    def longest(words: list[int], i: int) -> int:
        ends = range(i + 1, len(words) + 1)
        return max(e - i for e in ends if all(words[i:e] < words[j:e] for j in range(i + 1, e)))

    random = np.random.default_rng(1)
    for _ in range(300):
        words = np.unique(random.integers(0, random.integers(1, 5), random.integers(1, 14)), return_inverse=True)[1].tolist()
        assert periodic_runs.lyndon_lengths(words) == [longest(words, i) for i in range(len(words))]


def test_runs_equal_trying_every_period():
    random = np.random.default_rng(2)
    for _ in range(1500):
        words: list[int] = []
        for _ in range(random.integers(0, 9)):
            words += random.integers(0, 4, random.integers(1, 6)).tolist() * int(random.integers(1, 8))
        assert periodic_runs.find_runs([b"%d" % w for w in words]) == runs_by_trying(words)


def test_documents_keep_one_period(spark):
    rows = [(1, "a b a b a b a b c"), (2, None), (3, ""), (4, " \n"), (5, "A a A a A a"), (6, "so\tso so so so so  so end"), (6, "x y z"),
            (None, "é " * 9), (8, "left " + "one two three " * 20_000 + "right"), (9, "w" * 100_000)]
    docs = spark.createDataFrame([(i, t, "old", "old") for i, t in rows], "doc_id long, text string, runs string, collapsed string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()]
    assert got == [(1, [(0, 8, 2)], "a b c"), (2, [], ""), (3, [], ""), (4, [], ""), (5, [], "A a A a A a"), (6, [(0, 7, 1)], "so end"),
                   (6, [], "x y z"), (None, [(0, 9, 1)], "é"), (8, [(1, 60_000, 3)], "left one two three right"), (9, [], "w" * 100_000)]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
