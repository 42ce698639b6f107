"""The text operators against brute force, exact round trips and held-out rows, on small tables.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pyspark
import pytest
from pyspark.sql import functions as F

pytest.importorskip("paleoframe.llm")
import corpus_pipeline
from paleoframe.llm import (
    decontamination,
    jaccard_join,
    language,
    licences,
    nearest_vectors,
    packing,
    quality,
    sharding,
    text_arrays,
    token_counts,
    token_records,
    tokens,
)
from tests.conftest import data_root

WORDS = "amber basin cliff delta ember fjord gorge heath inlet knoll ledge marsh notch oasis plain quarry ridge slope".split()


def text_of(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


ODD = [None, "", " ", "\n\t ", "one", "Two  words", "é ñ ß", "%%% ### 12", "x" * 300_000, "a<|endoftext|> b   c \n "]
SCHEMA = "doc_id long, text string, lang string, score string, size string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    base = text_of(1, 200).split(" ")
    near = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in (3, 90, 150)]
    rows = [text_of(s, n) for s, n in ((2, 40), (3, 40), (4, 3000))] + [text_of(2, 40)] * 5 + near + [" ".join(base)]
    return list(enumerate(ODD + rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns that the operators add themselves are there already, with other contents."""
    return spark.createDataFrame([(i, t, "en", "old", "old") for i, t in texts] + [(3, "\n\t ", "en", "old", "old")], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def encoded(texts, path: str, end: list[int]) -> dict[int, list[int]]:
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    return {i: model.encode(t or "", add_special_tokens=False).ids + end for i, t in texts}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def shingle_set(text: str | None, k: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_records_round_trip(spark, docs, none, texts, tmp_path):
    path, folder = tokenizer("byte_bpe_50k.json"), f"file://{tmp_path}/records"
    want = encoded(texts, path, [0])
    index = token_records.write_records(docs, folder, path)
    rows = sorted(token_records.read_records(index, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([*want, 3])
    assert all(list(r.ids) == want[r.doc_id] and r.ids_crc32 == checksum(want[r.doc_id]) for r in rows)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    assert token_records.write_records(none, folder, path).count() == 0


def test_remembered_pieces_give_the_ids_of_the_whole_text():
    path = tokenizer("byte_bpe_50k.json")
    encoder = tokens.TextEncoder(path, max_pieces=40)
    parts = ["a", "Zé", "÷", "ÿ", "don't", "漢字", "9", "_x", ".", "!?", " ", "  ", "\n", "\t", "\u00a0", "\r\n", "<|endoftext|>", "e\u0301", "😀"]
    random = np.random.default_rng(8)
    texts = ["".join(random.choice(parts, n)) for n in range(60) for _ in range(20)]
    want = encoded(list(enumerate(texts)), path, [])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == list(want.values())


def test_record_checksums():
    # The published check value of CRC-32C for these nine digits is 0xE3069283.
    crc = 0xE3069283
    assert int(token_records.masked_crc32c([b"123456789"])[0]) == (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF
    payloads = [os.urandom(n) for n in (0, 3, 4, 255, 256, 257, 5000)]
    records = [memoryview(r) for r in token_records.frame(payloads)]
    assert [bytes(p) for p in token_records.unframe(records)] == payloads
    broken = bytearray(records[-1])
    broken[40] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_records.unframe([memoryview(broken)])


def test_packing_keeps_every_token(docs, none, texts):
    path = tokenizer("byte_bpe_50k.json")
    want = encoded(texts, path, [2])
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    assert sum(r.length for r in rows) == sum(map(len, want.values())) + len(want[3])
    assert all(r.ids_crc32 == checksum(want[r.doc_id][r.start:r.start + r.length]) for r in rows)
    assert all(len(want[r.doc_id]) > 64 for r in rows if r.piece)
    sequences: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sum(x.length for x in sequences.setdefault(r.sequence_id, []))
        sequences[r.sequence_id].append(r)
    assert max(sum(x.length for x in s) for s in sequences.values()) <= 64
    assert packing.pack_documents(none, path).count() == 0


def test_local_search_needs_fewer_bins():
    lengths = np.random.default_rng(1).integers(300, 420, 3000)
    first = packing.best_fit(lengths, 1024)
    better = packing.improve([b[:] for b in first], lengths, 1024)
    assert len(better) < len(first) and sorted(i for b in better for i in b) == list(range(3000))
    assert max(int(lengths[b].sum()) for b in better) <= 1024


def test_token_counts(docs, none, texts):
    path = tokenizer("word_bpe_49k.json")
    want = encoded(texts, path, [])
    rows = token_counts.count_tokens(docs, path, limit=100).collect()
    assert len(rows) == len(texts) + 1
    assert all(r.n_tokens == len(want[r.doc_id]) and r.over_limit == (r.n_tokens > 100) for r in rows)
    assert all(r.n_bytes == len((dict(texts)[r.doc_id] or "").encode()) for r in rows)
    assert token_counts.count_tokens(none, path).count() == 0


def test_near_duplicates_match_brute_force(docs, none, texts):
    sets = [shingle_set(t, 5) for _, t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, r in enumerate(root) if i == r]
    assert jaccard_join.similar_documents(none).count() == 0


def test_benchmark_items_are_found(spark, docs, none, texts):
    part = " ".join(text_of(4, 3000).split(" ")[1200:1230])
    items = spark.createDataFrame([(1, part), (2, text_of(99, 30)), (3, None), (4, ""), (5, "one")], "item_id long, text string")
    sets = {i.item_id: shingle_set(i.text, 5) for i in items.collect()}
    want = {(d, i) for d, t in texts for i, s in sets.items() if s and len(s & shingle_set(t, 5)) >= 0.8 * len(s)}
    assert want == {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()}
    clean = decontamination.without_items(docs, items)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in want}
    assert decontamination.find_items(none, items).count() == decontamination.find_items(docs, items.limit(0)).count() == 0


def test_languages(spark, docs, none):
    other = "ärger brücke höhle küste öde über stürmisch wüste zürich käse".split()
    random = np.random.default_rng(3)
    rows = [(i, text_of(i, 30), "en") if i % 2 else (i, " ".join(random.choice(other, 30)), "de") for i in range(60)]
    model = language.fit_languages(spark.createDataFrame(rows[:40], "doc_id long, text string, lang string"))
    held_out = language.predict_languages(spark.createDataFrame(rows[40:], "doc_id long, text string, lang string"), model)
    assert held_out.where("lang_pred <> lang").count() == 0
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(docs, model).collect()}
    assert all(odd[i] == ("und", 0.0) for i in (0, 1, 2, 3, 7)) and all(0 <= s <= 1 for _, s in odd.values())
    assert language.fit_languages(none) is None and language.predict_languages(docs, None).where("lang_pred <> 'und'").count() == 0


def test_unknown_languages_are_dropped(spark):
    """Labelled documents stay; other languages and random letters, made up or well-known sentences, go."""
    clean = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet")).where("lang IS NOT NULL AND length(text) >= 40")
    random = np.random.default_rng(3)
    unknown = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
        "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。",
        *("".join(random.choice(list("abcdefghijklmnopqrstuvwxyz    "), n)) for n in (100, 300, 1500))]
    other = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(unknown)], "doc_id long, text string")
    kept = corpus_pipeline.known_language(spark, clean.unionByName(other, allowMissingColumns=True), "").select("doc_id").collect()
    assert [r.doc_id for r in kept if r.doc_id < 0] == []
    assert len(kept) >= 0.99 * clean.count()


def test_stages_keep_the_columns_they_are_given(spark, tmp_path):
    """All names that the operators use for columns of their own are taken already."""
    names = ["score", "lang_pred", "likeness", "_key", "_row", "row", "group", "component_id", "document", "held_out"]
    docs = spark.createDataFrame([(i, text_of(i, 60), "en") for i in range(60)], "doc_id long, text string, lang string").withColumns(
        {c: F.concat(F.lit(c), F.col("doc_id")) for c in names})
    folder = f"file://{tmp_path}"
    spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, text_of(99, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    given = {tuple(r) for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        rows = [tuple(r) for r in kept.collect()]
        assert kept.columns == docs.columns and rows and set(rows) <= given


def test_language_samples_are_even(spark):
    rows = spark.range(20_000).withColumn("lang", F.when(F.col("id") % 100 > 0, "en").otherwise("de"))
    sizes = {r.lang: r["count"] for r in language.sampled(rows, "id", 150, 1000, "lang").groupBy("lang").count().collect()}
    assert sizes == {"en": 150, "de": 150}
    assert language.sampled(rows, "id", 150, 70, "lang").count() == 70


def test_quality(spark, docs):
    rows = [(i, text_of(i, 60) if i % 4 else " ".join(f"{w.upper()}!!" for w in text_of(i, 60).split(" "))) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(120)], "doc_id long, quality int")
    model = quality.fit_quality(table, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(table, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 > 0) for i in range(120, 200))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.fit_quality(table, labels.where("quality = 0")) is None


def test_shards_are_even_and_keep_equal_texts_together(spark, docs, none):
    many = spark.createDataFrame([(i, f"copy {i % 30}" if i < 90 else str(i)) for i in range(1000)], "doc_id long, text string")
    rows = sharding.balanced_shards(many, shards=7).collect()
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert {len(s) for s in by_shard.values()} == {142, 143}
    together = {i: {r.shard for r in rows if r.doc_id < 90 and r.doc_id % 30 == i} for i in range(30)}
    assert sum(len(s) == 1 for s in together.values()) >= 27
    hot = sharding.balanced_shards(many.select("doc_id", (many.doc_id % 3 == 0).cast("string").alias("text")), shards=7)
    assert {r["count"] for r in hot.groupBy("shard").count().collect()} == {142, 143}
    assert sharding.balanced_shards(docs, shards=40).count() == docs.count() and sharding.balanced_shards(none).count() == 0


def test_shards_follow_links_that_one_vote_cannot_settle(spark):
    """A chain that fits into a shard, one of two and a half shards, and a document with 150 neighbours."""
    table = spark.range(600).selectExpr("id AS doc_id", "CASE WHEN id IN (5, 6) THEN 'Ärger' WHEN id <> 7 THEN string(id) END AS text")
    pairs = [(i, i + 1) for i in range(59)] + [(i, i + 1) for i in range(100, 349)] + [(400, i) for i in range(401, 551)]
    links = spark.createDataFrame([*pairs, (1, 9999), (None, 3), (4, 4)], "a long, b long")
    rows = {r.doc_id: r for r in sharding.balanced_shards(table, shards=6, links=links).collect()}
    shard = {i: r.shard for i, r in rows.items()}
    assert [sorted(r.slot for r in rows.values() if r.shard == s) for s in range(6)] == [list(range(100))] * 6
    cut = [sum(shard[a] != shard[b] for a, b in part) for part in (pairs[:59], pairs[59:308], pairs[308:])]
    assert cut[0] <= 2 and cut[1] <= 12 and cut[2] <= 75
    assert shard[5] == shard[6]
    for i, text in ((5, "Ärger"), (7, ""), (8, "8")):
        assert (rows[i].size, rows[i].text_crc32) == (len(text.encode()) + 16, zlib.crc32(text.encode()))


@pytest.mark.parametrize(("rows", "least"), [(1000, 1.0), (20_000, 0.97)])
def test_shards_keep_groups_together_where_every_row_has_copies(spark, rows, least):
    table = spark.range(rows).selectExpr("id AS doc_id", f"concat('copy ', id % {rows // 5}) AS text")
    placed = sharding.balanced_shards(table).groupBy((F.col("doc_id") % (rows // 5)).alias("g")).agg(F.count_distinct("shard").alias("n"))
    assert placed.where("n = 1").count() >= least * rows / 5


def test_shards_split_only_groups_larger_than_a_shard(spark):
    table = spark.range(1000).selectExpr("id AS doc_id", "CASE WHEN id < 175 THEN concat('copy ', id % 25) WHEN id < 200 THEN 'full' "
                                         "WHEN id < 260 THEN 'larger' ELSE string(id) END AS text")
    placed = table.join(sharding.balanced_shards(table), "doc_id").groupBy("text").agg(F.count_distinct("shard").alias("n"))
    shards = {r.text: r.n for r in placed.collect()}
    assert shards.pop("larger") <= 5 and set(shards.values()) == {1}


def test_nearest_vectors(spark):
    random = np.random.default_rng(4)
    vectors = [random.normal(size=8).astype("float32").tolist() for _ in range(300)]
    vectors[40:90] = [vectors[40]] * 50
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0]), (1004, [None] * 8)]
    table = spark.createDataFrame(list(enumerate(vectors)) + odd, "vec_id long, embedding array<float>")
    rows = nearest_vectors.nearest_vectors(table, table.vec_id % 20 == 0, k=5).collect()
    exact = np.array(vectors, np.float64)
    for q in range(0, 300, 20):
        score = exact @ exact[q]
        near = sorted((i for i in range(300) if i != q), key=lambda i: (-score[i], i))[:5]
        assert [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] == near
    assert nearest_vectors.nearest_vectors(table.limit(0), table.vec_id >= 0).count() == 0


def test_a_search_compares_no_vector_twice_without_need():
    """Vectors made up at random need nearly all leaves of one tree, clusters only a few leaves."""
    random = np.random.default_rng(3)
    loose = random.normal(size=(4000, 32)).astype("float32")
    close = (loose[:40, None] * 5 + random.normal(size=(40, 100, 32))).reshape(-1, 32).astype("float32")
    close = close[random.permutation(len(close))]
    shares = {}
    for name, vectors in {"loose": loose, "close": close}.items():
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        forest, shares[name] = nearest_vectors.Forest.fit(vectors, 64 * nearest_vectors.LEAF).cheapest(vectors, 20)
        sizes = np.stack([np.bincount(own, minlength=64) for own in forest.leaves(vectors).T])
        for query in vectors[:20]:
            reached = forest.reach(query, sizes, shares[name] * len(vectors))
            assert sum(sizes[at] for at in reached) <= len(vectors)
    assert shares["close"] < 0.3 < shares["loose"] <= 1


def test_search_in_many_leaves(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LEAF", 100)
    monkeypatch.setattr(nearest_vectors, "SEARCH_LEAST", 0)
    monkeypatch.setattr(nearest_vectors, "QUERIES", 30)
    vectors = np.random.default_rng(5).normal(size=(2000, 16)).astype("float32")
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    rows = nearest_vectors.nearest_vectors(table, table.vec_id % 20 == 0, k=10).collect()
    exact = vectors.astype(np.float64) @ vectors[::20].T.astype(np.float64)
    exact[np.arange(0, 2000, 20), np.arange(100)] = -np.inf
    near = {(q * 20, int(i)) for q in range(100) for i in np.argsort(-exact[:, q])[:10]}
    assert len(rows) == 1000 and len(near & {(r.query_id, r.vec_id) for r in rows}) >= 900


def test_equal_products_go_to_the_smallest_ids(spark):
    """All but the query have the same product with it, and different vectors."""
    table = spark.createDataFrame([(i, [1.0, float(i % 400)] if i else [1.0, 0.0]) for i in range(400)], "vec_id long, embedding array<float>")
    rows = nearest_vectors.nearest_vectors(table, table.vec_id == 0, k=20).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in rows) == [(i, i, 1.0) for i in range(1, 21)]


def test_licences(spark):
    files = spark.createDataFrame([
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "x\ny"), (3, "a/b/d.py", "Licensed under the Apache License, Version 2.0."),
        (4, "e/f.py", None), (5, None, "This work is licensed under the GNU General Public License, version 3."), (6, "a.py", ""), (6, "a.py", "")],
        "doc_id long, path string, text string")
    rows = {r.doc_id: (r.licence, r.found_in, r.licence_path) for r in licences.file_licences(files).collect()}
    assert rows == {1: ("MIT", "licence file", "a/LICENSE"), 2: ("MIT", "folder", "a/LICENSE"), 3: ("Apache-2.0", "notice", "a/b/d.py"),
                    4: (None, None, None), 5: ("GPL-3.0", "notice", None), 6: (None, None, None)}
    assert licences.file_licences(files).count() == 7 and licences.file_licences(files.limit(0)).count() == 0


def test_texts_are_compared_with_licences_where_they_are(spark):
    texts = spark.createDataFrame([("a", "Licensed under the ISC License", 1)], "same string, notice string, files long")
    found = licences.matched_notices(texts, licences.notice_templates(spark), 0.5)
    assert [r.licence for r in found.collect()] == ["ISC"]
    # Products of words and licences are many times as large as the texts, so they are summed before any shuffle.
    assert not re.search(r"hashpartitioning\(same#\d+, licence#", found._jdf.queryExecution().executedPlan().toString())


def test_full_licence_texts_and_headers(spark):
    def shipped(name: str) -> str:
        with open(os.path.join(os.path.dirname(pyspark.__file__), "licenses", name), encoding="utf-8") as f:
            return f.read()

    full = [(licence, "LICENSE", f"Copyright 2020 Some Holder\n\n{' '.join(text.split())}") for licence, text in licences.licence_texts().items()]
    full += [("MIT", "COPYING", shipped("LICENSE-mustache.txt")), ("BSD-3-Clause", "LICENSE.txt", shipped("LICENSE-py4j.txt")),
             ("CC0-1.0", "LICENSE", shipped("LICENSE-CC0.txt"))]
    code = "\nimport os\nprint('the end of the file and of the program')\n"
    headers = [(licence, "a.py", "".join(f"# {line}\n" for line in text.split("\n")) + code) for licence, text in licences.NOTICES]
    embedded = [(licence, "b.py", text + code) for licence, text in licences.licence_texts().items() if licence in ("MIT", "ISC", "Unlicense")]
    gpl, by = licences.licence_texts()["GPL-3.0"], licences.licence_texts()["CC-BY-4.0"]
    full += [("AGPL-3.0", "COPYING", gpl.replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE", 1)),
             ("CC-BY-NC-4.0", "LICENSE", by.replace("Attribution 4.0 International", "Attribution-NonCommercial 4.0 International"))]
    # A changed text, and a licence file that is mostly about other things.
    full += [("MPL-2.0", "LICENSE", " ".join(w for i, w in enumerate(licences.licence_texts()["MPL-2.0"].split()) if i % 7)),
             ("MIT", "LICENSE", f"{text_of(5, 400)}\nReleased under the MIT License.\n{text_of(6, 400)}")]
    spdx = [(licence, "c.py", f"# SPDX-License-Identifier: {tag}\n{code}") for licence, tag in (
        ("MIT", "MIT"), ("GPL-2.0", "GPL-2.0-or-later"), ("Zlib", "Zlib"), ("MIT OR Apache-2.0", "MIT OR Apache-2.0 */"), ("ISC", "isc-->"))]
    other = [(None, "d.py", "# The owner of the car and the driver of the car need a licence to use the road."), (None, "LICENSE", text_of(1, 200))]
    cases = full + headers + embedded + spdx + other
    files = spark.createDataFrame([(i, f"{i}/{name}", text) for i, (_, name, text) in enumerate(cases)], "doc_id long, path string, text string")
    # The weights depend on the other notices; many short ones must not hide the long ones.
    short = spark.range(1000, 1400).selectExpr("id", "concat(id, '/e.py')", "'Released under the MIT License.'")
    for table in (files, files.union(short)):
        found = {r.doc_id: r.licence for r in licences.file_licences(table).collect()}
        assert [(i, found[i]) for i in range(len(cases))] == [(i, licence) for i, (licence, *_) in enumerate(cases)]


def test_shingles_of_short_texts():
    """Such a text alone, and after one so long that it fills a slice of its own."""
    for texts in [[text_of(1, n)] for n in range(7)] + [["x " * 600_000, text_of(1, n)] for n in range(7)]:
        found = []
        for first, last, data, at in text_arrays.slices(pa.array(texts)):
            hashes, to = text_arrays.shingles(data, at, 5)
            found += [len(set(hashes[to[i]:to[i + 1]].tolist())) for i in range(last - first)]
        assert found == [len(shingle_set(t, 5)) for t in texts]


def test_benchmark_search_in_one_short_text(spark):
    items = spark.createDataFrame([(1, text_of(4, 30)), (2, "amber basin")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Amber basin")], "doc_id long, text string")
    assert [r.item_id for r in decontamination.find_items(docs, items).collect()] == [2]
