"""Finds stretches of text that repeat themselves over and over, and keeps one period of each.

A run is a longest stretch of words with a period: words that far apart are the same. Every run holds
a word sequence of one period's length that is a Lyndon word (smaller than all its own endings) in one
of two orders, that of the words or its reverse, and is the longest such word where it begins. The
first phase of Baier's suffix sorter finds these longest Lyndon words: it groups suffixes by them. Each
one that follows itself is then extended to both sides as far as the period goes.

Most words are in no run, since a word of a run with four periods occurs four times in it. Stretches
between rarer words are looked at by themselves, which leaves little to sort in usual texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Least number of periods and of words in a run.
PERIODS, LEAST = 4, 6
#: How often a stretch is cut at words too rare within it. What is left is searched as it is.
CUTS = 12


def lyndon_lengths(words: list[int]) -> list[int]:
    """For each position, the length of the longest Lyndon word that begins there.

    `words` are numbers from 0, and the end of the sequence is smaller than any word. Groups of
    positions are taken from the largest down. The nearest position before a group's member that is in
    a smaller group has the member's word as a part of its own, so it moves on to a larger group.
    """
    n, groups = len(words), max(words, default=-1) + 1
    group, length = list(words), [1] * groups
    members: list[list[int]] = [[] for _ in range(groups)]
    for i, w in enumerate(words):
        members[w].append(i)
    below, above = list(range(-1, groups - 1)), [*range(1, groups), -1]
    before = list(range(n + 1))  # position i + 1 leads to the nearest one up to i whose group is still to come
    lengths = [0] * n
    current = groups - 1
    while current >= 0:
        size, own = length[current], [i for i in members[current] if group[i] == current]
        for i in own:
            lengths[i] = size
            before[i + 1] = i
        times: dict[int, int] = {}
        for i in own:
            at = i
            while before[at] != at:
                before[at] = before[before[at]]
                at = before[at]
            if at:
                times[at - 1] = times.get(at - 1, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, count in times.items():
            moved.setdefault((count, group[i]), []).append(i)
        for count, old in sorted(moved, reverse=True):
            new = len(length)
            length.append(length[old] + count * size)
            members.append(moved[count, old])
            for i in members[new]:
                group[i] = new
            # Right above the old group, below those with more repeats.
            below.append(old)
            above.append(above[old])
            below[above[old]] = new  # the group being taken at least is larger
            above[old] = new
        current = below[current]
    return lengths


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of two arrays are the same."""
    n, at, step = min(len(a), len(b)), 0, 32
    while at < n:
        differ = a[at:min(n, at + step)] != b[at:min(n, at + step)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return n


def _runs(codes: np.ndarray) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs of a stretch of numbered words."""
    found = set()
    _, codes = np.unique(codes, return_inverse=True)
    for order in (codes, codes.max() - codes):
        size = np.array(lyndon_lengths(order.tolist()))
        # In a run with four periods, three of these words at least follow each other.
        third = np.arange(len(size)) + 2 * size
        at = np.flatnonzero(third < len(size))
        at = at[(size[at + size[at]] == size[at]) & (size[third[at]] == size[at])]
        extended: dict[int, int] = {}  # how far the last stretch with a period is known to go on
        for i, p in zip(at.tolist(), size[at].tolist(), strict=True):
            if i < extended.get(p, 0):
                continue
            right = common_length(codes[i:], codes[i + p:])
            if right:
                extended[p] = i + right
                left = common_length(codes[:i][::-1], codes[:i + p][::-1])
                if left + right + p >= max(LEAST, PERIODS * p):
                    found.add((i - left, left + right + p, p))
    return found


def _stretches(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last-but-one position of the stretches that may hold runs."""
    todo = [(0, len(codes), CUTS)]
    while todo:
        start, end, cuts = todo.pop()
        own = codes[start:end]
        if cuts < CUTS:  # numbers of a short stretch are spread over those of the whole text
            own = np.unique(own, return_inverse=True)[1]
        often = np.bincount(own)[own] >= PERIODS
        if often.all() or not cuts:
            yield start, end
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[0], often.view(np.int8), [0]])))
        for a, b in edges.reshape(-1, 2)[np.diff(edges)[::2] >= LEAST].tolist():
            todo.append((start + a, start + b, cuts - 1))


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run with at least `PERIODS` periods and `LEAST` words, in order."""
    if len(words) < LEAST:
        return []
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    return sorted((start + s, n, p) for start, end in _stretches(codes) for s, n, p in _runs(codes[start:end]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that come after the first period of a run."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period, by start and period) and collapsed text of every document.

    Words are what stands between white space, told apart by case, and are joined by single spaces
    in the collapsed text. A null, empty or blank text has no runs and an empty collapsed text. Each row
    is handled by itself, repeated rows and rows without doc_id too.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                own = find_runs(words)
                runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own])
                texts.append(b" ".join(collapsed(words, own)))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string")
