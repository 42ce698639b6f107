"""Shards of equal size that keep linked documents together, by balanced label propagation.

Documents with the same text are linked, and so are those that a table of links names. Linked documents
form groups of at most a shard: in every turn, each group that is to move takes the label of the
neighbour with most links to it, as far as that one has room, until no two linked groups fit into one
shard. Documents with the same text all have the same neighbours, so they are one group from the start.

Every group then goes to the shard where most of its members are; groups for which that has no room go
whole to shards that have some. At last the shards are levelled: documents beyond a shard's size fill
the gaps of others, unlinked ones first. All steps are joins and aggregates over groups and counts.

A group of equal texts larger than a shard is dealt into parts of about a full shard each, so that no
text is too frequent to be handled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paleoframe.llm.components import attach
from paleoframe.operators.common import materialize, running_sum

#: Groups of more than this part of a shard are placed one by one; there are few of them.
LARGE = 16
#: Rows numbered together in one task.
ROWS_PER_BLOCK = 50_000


def shared_passages(docs: DataFrame, least: int = 200) -> DataFrame:
    """Links (a, b) between documents that share a line of at least `least` characters.

    All documents with a line are linked with the one of smallest doc_id, so a line that many share
    gives as many links as it has documents.
    """
    lines = docs.select(F.col("doc_id").cast("long").alias("a"), F.explode(F.split("text", "\n")).alias("line")).where(F.length("line") >= least)
    lines = materialize(lines.select("a", F.xxhash64("line").alias("line")).distinct())
    first = lines.groupBy("line").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return attach(lines, first, "line", "a").where("a <> b").select("a", "b")


def _at(values: list[int], i: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), i.cast("int") + 1)


def _sums(values: list[int]) -> list[int]:
    out = [0]
    for v in values:
        out.append(out[-1] + v)
    return out


def _holder(sums: list[int], place: Column) -> Column:
    """Which of the stretches that end at `sums[1:]` holds a place."""
    return F.size(F.filter(F.array(*[F.lit(v).cast("long") for v in sums[1:]]), lambda v: v <= place))


def _propagate(sizes: DataFrame, links: DataFrame, quota: int) -> DataFrame:
    """node and label of every node, so that few links join different labels and none has over `quota` members.

    `sizes` has node and n, its members; `links` has a, b and weight, each link once. Labels move only to
    larger ones (chance decides between equals) that don't move themselves, so two never swap places.
    """
    labels = materialize(sizes.select("node", F.col("node").alias("label"), "n"))
    links = materialize(links.union(links.select("b", "a", "weight")))
    turn = 0
    while True:
        turn += 1
        total = materialize(labels.groupBy("label").agg(F.sum("n").alias("n")))
        near = attach(links, total.select(F.col("label").alias("a"), F.col("n").alias("n_a")), "a", "b")
        near = attach(near, total.select(F.col("label").alias("b"), F.col("n").alias("n_b")), "b", "a")
        # Labels only grow, so links too long for a shard are done with.
        near = materialize(near.where(F.col("n_a") + F.col("n_b") <= quota))
        if near.isEmpty():
            return labels.select("node", "label")
        wish = near.groupBy("a", "n_a").agg(F.max(F.struct("weight", F.xxhash64("a", "b").alias("tie"), "b", "n_b")).alias("to"))
        order = [F.struct(F.col(n).alias("n"), F.xxhash64(c, F.lit(turn)).alias("chance")) for n, c in (("n_a", "a"), ("n_b", "b"))]
        movers = materialize(wish.select("a", "n_a", "to.b", "to.n_b").where(order[0] < order[1]))
        wish = materialize(movers.join(movers.select(F.col("a").alias("b")), "b", "left_anti").withColumn("block", F.pmod(F.xxhash64("a"), F.lit(64))))
        moved = running_sum(wish, ["b"], ["block", "a"], F.col("block"), {"taken": "n_a"}).where(F.col("taken") + F.col("n_b") <= quota)
        moved = materialize(moved.select(F.col("a").alias("label"), F.col("b").alias("new")))
        labels = materialize(labels.join(moved, "label", "left").select("node", F.coalesce("new", "label").alias("label"), "n"))
        links = near.drop("n_a", "n_b")
        for side in ("a", "b"):
            links = links.join(moved.withColumnRenamed("label", side), side, "left").withColumn(side, F.coalesce("new", side)).drop("new")
        links = materialize(links.where("a <> b").groupBy("a", "b").agg(F.sum("weight").alias("weight")))


def _linked(nodes: DataFrame, links: DataFrame, quota: int) -> DataFrame:
    """`nodes` with the hubs that propagation along `links` (a and b, by doc_id) gives."""
    nodes = nodes.withColumn("node", F.coalesce("hub", F.xxhash64("doc_id", F.lit("node"))))
    known = nodes.select("doc_id", "node").distinct()
    pairs = links.select(F.col("a").cast("long"), F.col("b").cast("long")).join(known.toDF("a", "node_a"), "a").join(known.toDF("b", "node_b"), "b")
    edges = materialize(pairs.where("node_a <> node_b").groupBy(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
                        .agg(F.count("*").alias("weight")))
    ends = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    sizes = nodes.groupBy("node").agg(F.count("*").alias("n")).join(ends, "node", "left_semi")
    labels = _propagate(sizes, edges, quota)
    return materialize(attach(nodes.join(ends, "node", "left_semi"), labels, "node", "doc_id").withColumn("hub", F.col("label")).drop("node", "label")
                       .unionByName(nodes.join(ends, "node", "left_anti").drop("node")))


def _place(cells: DataFrame, quota: int, shards: int) -> DataFrame:
    """hub, large and shard of every hub, from cells (hub, origin, n): its members that began in one shard."""
    hubs = materialize(cells.groupBy("hub").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", F.xxhash64("hub", "origin").alias("tie"), "origin")).alias("l"))
        .select("hub", "n", F.col("l.origin").alias("lead"), (F.col("n") * LARGE > quota).alias("large")))
    room, placed = [quota] * shards, []
    # At most about `shards` times `LARGE` rows, whatever the number of documents.
    for r in sorted(hubs.where("large").collect(), key=lambda r: (-r["n"], r["hub"])):
        shard = r["lead"] if room[r["lead"]] >= r["n"] else max(range(shards), key=lambda s: (room[s], -s))
        room[shard] -= r["n"]
        placed.append((r["hub"], True, shard))
    room = [max(0, n) for n in room]

    small = hubs.where("not large")
    blocks = max(1, -(-small.count() // (shards * ROWS_PER_BLOCK)))
    small = small.withColumn("block", F.pmod("hub", F.lit(blocks)).cast("int"))
    before = small.groupBy("lead", "block").agg(F.sum("n").alias("sum")).withColumn(
        "before", F.sum("sum").over(Window.partitionBy("lead").orderBy("block")) - F.col("sum")).drop("sum")
    small = materialize(small.join(F.broadcast(before), ["lead", "block"]).withColumn(
        "end", F.sum("n").over(Window.partitionBy("lead", "block").orderBy("hub")) + F.col("before")))
    fits = F.col("end") <= _at(room, F.col("lead"))
    loads = {r["lead"]: r for r in small.groupBy("lead").agg(
        F.sum("n").alias("all"), F.coalesce(F.sum(F.when(fits, F.col("n"))), F.lit(0)).alias("kept")).collect()}
    kept = [loads[s]["kept"] if s in loads else 0 for s in range(shards)]
    over = _sums([loads[s]["all"] - kept[s] if s in loads else 0 for s in range(shards)])
    gap = _at(over, F.col("lead")) + F.col("end") - F.col("n") - _at(kept, F.col("lead"))  # numbers all members that do not fit
    free = _sums([room[s] - kept[s] for s in range(shards)])
    moved = small.select("hub", "large", F.when(fits, F.col("lead")).otherwise(F.least(_holder(free, gap), F.lit(shards - 1))).alias("shard"))
    return moved.union(cells.sparkSession.createDataFrame(placed, "hub long, large boolean, shard int"))


def _level(nodes: DataFrame, shards: int) -> DataFrame:
    """Gives every row a shard and a slot so that sizes differ by one at most.

    Rows of a shard are numbered block by block: those of large hubs first, then small hubs one after
    the other, then unlinked rows. Those numbered beyond the shard's size take the free slots of other
    shards, one after the other.
    """
    blocks = max(1, -(-nodes.count() // (shards * ROWS_PER_BLOCK)))
    nodes = nodes.withColumns({"alone": F.when(F.col("hub").isNull(), 2).when(F.col("large"), 0).otherwise(1),
                               "tie": F.when(~F.col("large"), F.col("hub")).otherwise(F.col("tie"))})
    nodes = nodes.withColumn("block", F.pmod("tie", F.lit(blocks)).cast("int"))
    sizes = nodes.groupBy("shard", "alone", "block").agg(F.count("*").alias("n"))
    before = sizes.withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("alone", "block")) - F.col("n")).drop("n")
    totals = {r["shard"]: r["n"] for r in sizes.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    total = [totals.get(s, 0) for s in range(shards)]
    least, more = divmod(sum(total), shards)
    size = [least] * shards
    for s in sorted(range(shards), key=lambda s: (-total[s], s))[:more]:
        size[s] += 1
    over = _sums([max(0, total[s] - size[s]) for s in range(shards)])
    free = _sums([max(0, size[s] - total[s]) for s in range(shards)])

    place = F.row_number().over(Window.partitionBy("shard", "alone", "block").orderBy("tie", "doc_id")) - 1 + F.col("before")
    placed = nodes.join(F.broadcast(before), ["shard", "alone", "block"]).withColumn("place", place.cast("long"))
    extra = F.col("place") - _at(size, F.col("shard"))
    gap = _at(over, F.col("shard")) + extra  # numbers all rows that do not fit
    return (placed.withColumn("gap", F.when(extra >= 0, gap)).withColumn("to", F.when(F.col("gap").isNotNull(), _holder(free, F.col("gap"))))
            .withColumn("slot", F.when(F.col("to").isNull(), F.col("place")).otherwise(
                _at(total, F.col("to")) + F.col("gap") - _at(free, F.col("to"))))
            .withColumn("shard", F.coalesce("to", "shard").cast("int")))


def balanced_shards(docs: DataFrame, shards: int = 40, links: DataFrame | None = None) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard of every document.

    Shards hold equal numbers of documents, give or take one (law `rows`), and slots number the
    documents of a shard from 0. size is the text's UTF-8 bytes plus 16. A null text has no bytes, the
    checksum of an empty text and is equal to no other. Rows with the same doc_id are separate documents.
    `links` names further documents to keep together by their doc_ids, in columns a and b; links to
    documents that are not there, and nulls, count for nothing.
    """
    text = F.col("text").cast("binary")
    nodes = materialize(docs.select(
        F.col("doc_id").cast("long"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"), F.md5(text).alias("same"),
        F.xxhash64("doc_id", F.lit("tie")).alias("tie")).withColumn("origin", F.pmod("tie", F.lit(shards)).cast("int")))
    quota = max(1, nodes.count() // shards)
    groups = nodes.where("same is not null").groupBy("same").agg(F.count("*").alias("members")).where("members > 1")
    part = F.floor(F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(1 << 20)) / (1 << 20) * F.col("members") / quota)
    nodes = materialize(nodes.join(groups, "same", "left").withColumn(
        "hub", F.when(F.col("members").isNotNull(), F.xxhash64("same", part))).drop("same", "members"))
    if links is not None:
        nodes = _linked(nodes, links, quota)
    cells = materialize(nodes.where("hub is not null").groupBy("hub", "origin").agg(F.count("*").alias("n")))
    # Joined by the origin too, so that the rows of a large hub do not meet in one task.
    moved = cells.select("hub", "origin").join(_place(cells, quota, shards), "hub")
    wanted = nodes.join(moved, ["hub", "origin"], "left").withColumn("shard", F.coalesce("shard", "origin"))
    return _level(materialize(wanted), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))
