"""Groups of documents whose word shingles are nearly the same, by an exact set similarity join.

Documents with equal shingle sets form a class, and classes are compared by prefixes. Shingles are
put in one order for all documents: rare ones first, frequent ones after them in small groups. A
document indexes only the start of its own shingles in that order, long enough that no similar
document can miss all of it: single shingles where they are rare, and pairs of shingles of one
group where they are frequent, with a longer start to make up for it. Which shingles count as
frequent changes the cost only, never the result.

Within an index entry no list of all pairs is made. Every class is first compared with the entry's
most typical one; what that links is one component, and only classes of different components are
compared afterwards, if sizes and positions leave room for enough common shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paleoframe.llm.components import components
from paleoframe.llm.text_arrays import mix, shingles, slices
from paleoframe.llm.tokens import release_encoders
from paleoframe.operators.common import IntermediateTables, materialize

#: Bits of the filters for hashed values: 8 MB, however many values there are.
FILTER_BITS = 26
#: A shingle is frequent if at least this share of all documents, and two, have it.
FREQUENT_SHARE = 1e-6


def _hash_filter(values: DataFrame, column: str) -> np.ndarray:
    """Marks the first bits of every hashed value of a long column."""
    top = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    rows = (values.select(F.shiftright(top, 15).alias("bucket"), top.bitwiseAND(F.lit((1 << 15) - 1)).alias("position"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits")).collect())
    table = np.zeros((1 << (FILTER_BITS - 15), 1 << 12), np.uint8)
    for r in rows:
        table[r.bucket] = np.frombuffer(bytes(r.bits), np.uint8)
    return table.reshape(-1)


def _passes(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which hashed values may be in the filter: false alarms are possible, misses are not."""
    top = values.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (table[top >> np.uint64(3)] >> (top & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _distinct_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every text; none for a text without words."""
    release_encoders()
    for first, last, data, at in slices(column):
        hashes, to = shingles(data, at, k)
        for i in range(last - first):
            yield np.unique(hashes[to[i]:to[i + 1]])


def _set_key(own: np.ndarray) -> int:
    """A 64-bit key of a set, from all its shingles."""
    return int(mix(mix(own).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(own))).view(np.int64)[0])


def _sketch(own: np.ndarray, bits: int) -> np.ndarray:
    """For each value of the last bits of a shingle, whether an odd number of shingles has it.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    return np.packbits(np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").view(np.int64)


def _frequent(docs: DataFrame, k: int) -> np.ndarray:
    """A filter for the shingles that many different texts share, as counted in batches of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 4000):
                sets = {_set_key(s): s for s in _distinct_sets(batch.column(0)[first:first + 4000], k)}
                found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return _hash_filter(counts.where(F.col("n") >= docs.count() * FREQUENT_SHARE), "shingle")


def _levels(n: int, percent: int) -> set[int]:
    """The size levels at which a set of `n` can meet a similar one."""
    return {(-(-n * percent // 100)).bit_length(), n.bit_length(), (n * 100 // percent).bit_length()}


def index_entries(own: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of one set of sorted shingles, and how many shingles two sets that meet there
    first can have in common at most, as far as this set tells.

    A similar set lacks at most `missing` of these shingles. One more single entry than that, or as
    many shingles beyond the first of each group, cannot all be lost.
    """
    n = len(own)
    missing = n - -(-n * percent // 100)
    if n == 0 or missing == 0 and n * 100 // percent == n:  # only an equal set is similar
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rare, often = own[~frequent], own[frequent]
    single = rare[:missing + 1]
    entries, most = [single], [n - np.arange(len(single))]
    if len(rare) <= missing:
        for level in _levels(n, percent):
            groups = np.uint64(1 if level <= 4 else 1 << (level - 2))
            group = mix(often ^ np.uint64(level)) & (groups - np.uint64(1))
            order = np.argsort(group, kind="stable")
            shingle, group = often[order], group[order]
            new = np.concatenate([[True], group[1:] != group[:-1]])
            ordinal = np.cumsum(new) - 1
            spare = np.cumsum(~new)  # shingles beyond the first of their group, so far
            enough = int(np.searchsorted(spare, missing + 1 - len(rare)))
            if enough >= len(spare):
                raise ValueError("the similarity is too low for this index")
            end = int(np.searchsorted(ordinal, ordinal[enough], side="right"))
            for apart in range(1, end):
                first = np.flatnonzero(group[apart:end] == group[:end - apart])
                if not len(first):
                    break
                entries.append(mix(shingle[first] * np.uint64(3) ^ mix(shingle[first + apart] + np.uint64(level))))
                most.append(n - len(rare) - first + ordinal[first])
    return np.concatenate(entries), np.minimum(np.concatenate(most), n)


def _similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    return common * 100 >= (a + b - common) * percent


def _row(text: str) -> Column:
    """Tells a document from others with the same doc_id."""
    return F.xxhash64("doc_id", text)


def _features(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_key and the index entries of every document."""
    table = docs.sparkSession.sparkContext.broadcast(_frequent(docs, k))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches, bits, entries, most = [], [], [], [], [], []
            for own in _distinct_sets(batch.column(1), k):
                frequent = _passes(table.value, own)
                entry, room = index_entries(own, frequent, percent)
                sizes.append(len(own))
                keys.append(_set_key(own) if len(own) else None)
                sketches.append(_sketch(own, max(256, 1 << max(0, len(own) - 1).bit_length())))
                bits.append(_sketch(own, 256))
                entries.append(entry)
                most.append(room)
            to = pa.array(np.concatenate([[0], np.cumsum([len(e) for e in entries])]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(to, pa.array(np.concatenate(v).astype(t, copy=False).view(w))) for v, t, w in (
                (entries, np.uint64, np.int64), (most, np.int32, np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                                              pa.array(sketches, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64())), *lists],
                                             ["doc_id", "row", "n_shingles", "set_key", "sketch", "bits", "entries", "most"])

    return docs.select(F.col("doc_id").cast("long"), "text", _row("text").alias("row")).mapInArrow(
        features, "doc_id long, row long, n_shingles long, set_key long, sketch array<long>, bits array<long>, entries array<long>, most array<int>")


def _shared_entries(features: DataFrame) -> DataFrame:
    """entry, set_key, n and most of the index entries that different sets have in common.

    Most entries belong to one set alone. A filter of fixed size keeps those out of the joins.
    """
    several = (features.select(F.explode("entries").alias("entry"), "set_key").groupBy("entry")
               .agg(F.min("set_key").alias("_a"), F.max("set_key").alias("_b")).where("_a <> _b"))
    table = features.sparkSession.sparkContext.broadcast(_hash_filter(several, "entry"))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("entries")
            entry, most = lists.flatten(), batch.column("most").flatten()
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            chosen = np.flatnonzero(_passes(table.value, entry.to_numpy()))
            row = pa.array(row[chosen])
            yield pa.RecordBatch.from_arrays(
                [entry.take(pa.array(chosen)), batch.column("set_key").take(row), batch.column("n_shingles").take(row),
                 most.take(pa.array(chosen))], ["entry", "set_key", "n", "most"])

    return (features.select("entries", "most", "set_key", "n_shingles").where(F.size("entries") > 0)
            .mapInArrow(shared, "entry long, set_key long, n long, most int").distinct())


def _needed_sets(docs: DataFrame, needed: DataFrame, k: int) -> DataFrame:
    """set_key and shingles of the documents in `needed` (column doc_id), and of few others."""
    table = docs.sparkSession.sparkContext.broadcast(_hash_filter(needed.select(F.xxhash64("doc_id").alias("id")), "id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = np.flatnonzero(_passes(table.value, batch.column(0).to_numpy()))
            own = [s for s in _distinct_sets(batch.column(1).take(pa.array(chosen)), k) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_key(s) for s in own], pa.int64()),
                 pa.array([s.view(np.int64) for s in own], pa.list_(pa.int64()))], ["set_key", "shingles"])

    return docs.select(F.xxhash64("doc_id"), "text").mapInArrow(sets, "set_key long, shingles array<long>")


def _folded(sketch: str, other: str) -> Column:
    """A sketch with half the bits if it is longer than the other one."""
    half = (F.size(sketch) / 2).cast("int")
    return F.when(F.size(sketch) > F.size(other), F.zip_with(
        F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(sketch))


def _may_be_similar(a: Column, b: Column, sizes: Column, percent: int) -> Column:
    """False only for sets whose sketches of equal length differ in too many bits."""
    apart = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, n: s + n)
    return apart * (100 + percent) <= sizes * (100 - percent)


def _verified(docs: DataFrame, classes: DataFrame, pairs: DataFrame, k: int, percent: int, tables: IntermediateTables) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar: first by sketches, then by whole sets."""
    a, b = (classes.select(F.col("set_key").alias(c), F.col("n").alias(f"n{c}"), F.col("sketch").alias(f"s{c}")) for c in "ab")
    pairs = tables.keep(pairs.distinct().join(a, "a").join(b, "b").where(
        _may_be_similar(_folded("sa", "sb"), _folded("sb", "sa"), F.col("na") + F.col("nb"), percent)).select("a", "b"))
    keys = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    sets = tables.keep(_needed_sets(docs, classes.join(keys, "set_key", "left_semi"), k))
    common = F.size(F.array_intersect("x", "y"))
    return tables.keep(pairs.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x")), "a")
                       .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y")), "b")
                       .where(_similar(common, F.size("x"), F.size("y"), percent)).select("a", "b"))


def similar_documents(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, row and group of every document.

    Two documents link when the Jaccard similarity of their sets of `k`-word shingles (A to Z in
    lower case; a text with fewer words is one shingle) is at least `percent` (75 to 100) in a
    hundred. component_id is the smallest doc_id that links lead to. A text without words is linked
    with nothing. Rows with the same doc_id are treated as separate documents; row tells those with
    different texts apart, and group is the same for all documents of a component, null without words.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100")
    tables = IntermediateTables()
    features = tables.keep(_features(docs, k, percent))
    classes = tables.keep(features.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n"), F.any_value("sketch").alias("sketch"), F.any_value("bits").alias("bits")))
    entries = tables.keep(_shared_entries(features))
    # Dealt by entry once: the aggregate and the join below read the same shuffle, as no other condition
    # is left for the planner to add to one of them.
    entries_dealt = entries.where(" AND ".join(f"{c} IS NOT NULL" for c in entries.columns)).repartition("entry")
    # The set with most shingles in common with others stands for an entry.
    typical = entries_dealt.groupBy("entry").agg(F.count("*").alias("members"), F.max(F.struct("most", "n", "set_key")).alias("t")).where(
        "members > 1").select("entry", F.col("t.set_key").alias("typical"), F.col("t.n").alias("typical_n"), F.col("t.most").alias("typical_most"))

    def near(most: str, n: str) -> Column:
        return _similar(F.least("most", most), F.col("n"), F.col(n), percent)

    first = _verified(docs, classes, entries_dealt.join(typical, "entry").where(F.col("set_key") != F.col("typical")).where(
        near("typical_most", "typical_n")).select(F.col("set_key").alias("a"), F.col("typical").alias("b")), k, percent, tables)
    roots = components(first, tables.keep)

    nodes = classes.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", F.coalesce("root", "set_key").alias("root"), "bits")
    same_entry = Window.partitionBy("entry")
    placed = (entries.join(nodes.drop("bits"), "set_key")
              .withColumns({"_a": F.min("root").over(same_entry), "_b": F.max("root").over(same_entry)}).where("_a <> _b").drop("_a", "_b"))
    placed = tables.keep(placed.join(nodes.select("set_key", "bits"), "set_key")).repartition("entry")
    other = placed.select("entry", *[F.col(c).alias(f"other_{c}") for c in ("set_key", "n", "most", "root", "bits")])
    apart = (F.col("root") < F.col("other_root")) & near("other_most", "other_n") & _may_be_similar(
        F.col("bits"), F.col("other_bits"), F.col("n") + F.col("other_n"), percent)
    more = _verified(docs, classes, placed.join(other, (placed["entry"] == other["entry"]) & apart).select(
        F.col("set_key").alias("a"), F.col("other_set_key").alias("b")), k, percent, tables)
    roots = components(more.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))), tables.keep)

    known = classes.select("set_key", "doc_id").join(roots.select(F.col("node").alias("set_key"), "root"), "set_key")
    least = known.groupBy("root").agg(F.min("doc_id").alias("component"))
    linked = known.join(least, "root").select("set_key", "component", "root")
    whole = classes.select("set_key", "doc_id").join(linked, "set_key", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id"), F.coalesce("root", "set_key").alias("group"))
    result = materialize(features.select("doc_id", "row", "n_shingles", "set_key").join(whole, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "row", "group"))
    tables.delete()
    return result


def without_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The documents of `docs`, with all columns, but of each group only one with the smallest doc_id.

    Documents without words all stay, except for repeated rows.
    """
    found = similar_documents(docs, k, percent)
    first = found.where("group is not null").groupBy("group").agg(F.min(F.struct("doc_id", "row")).alias("_f")).select("_f.row")
    kept = first.union(found.where("group is null").select("row")).distinct()
    # All columns in one, so that none clashes with the row's hash.
    rows = docs.select(_row("text").alias("row"), F.struct("*").alias("document"))
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("document.*")
