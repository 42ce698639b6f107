"""SimHash groups against comparing all pairs. All texts and fingerprints are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

pytest.importorskip("paleoframe.llm")
from paleoframe.llm import fingerprints
from paleoframe.operators.common import IntermediateTables


def groups(prints: list[int], distance: int) -> list[int]:
    """The first position that links lead to, for every position."""
    root = list(range(len(prints)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if ((a ^ prints[j]) & (2**64 - 1)).bit_count() <= distance:
                a_root, b_root = find(i), find(j)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return [find(i) for i in range(len(prints))]


def test_fingerprint_is_the_majority_of_shingle_bits():
    words = "The amber BASIN by the cliff by the cliff".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).lower(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprints.fingerprint("\n".join(words)) % 2**64 == want
    assert fingerprints.fingerprint(" One\ttwo ") % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint(" \n") == 0


def test_documents_match_all_pairs(spark):
    random = np.random.default_rng(5)
    base = [str(w) for w in random.integers(0, 500, 300)]
    texts = [None, "", " ", "one", "One", "Ünï cödé", "x" * 200_000, " ".join(base)] + [" ".join([*base[:i], "new", *base[i + 1:]]) for i in range(40)]
    rows = [*enumerate(texts, 10), (3, " ".join(base)), (3, " ".join(base)), (None, "one")]
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in rows], "doc_id long, text string, fingerprint string, component_id int")
    prints = [fingerprints.fingerprint(t) for _, t in rows]
    root = groups(prints, 3)
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None) for r in root}
    got = fingerprints.similar_fingerprints(docs).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, p, least[r])) for (i, _), p, r in zip(rows, prints, root, strict=True))
    assert fingerprints.similar_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [20, 4096])
def test_crowded_blocks_are_split_without_losing_links(spark, block_rows):
    """Most fingerprints lie around two centres, so that whole blocks are full of different ones."""
    random = np.random.default_rng(block_rows)
    centres = [int(c) for c in random.integers(0, 2**62, 2)]
    prints = {int(random.integers(0, 2**62)) for _ in range(50)}
    for i in range(250):
        bits = random.choice(64, random.integers(1, 9), replace=False)
        prints.add(centres[i % 2] ^ sum(1 << int(b) for b in bits))
    prints = sorted(p - 2**64 if p >> 63 else p for p in prints)
    tables = IntermediateTables()
    links = fingerprints.close_links(spark, spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3, tables, block_rows).collect()
    at = {p: i for i, p in enumerate(prints)}
    root = np.arange(len(prints))
    if links:
        root = fingerprints._connect(root, np.array([at[r.a] for r in links]), np.array([at[r.b] for r in links]))
    assert root.tolist() == groups(prints, 3)
    tables.delete()
