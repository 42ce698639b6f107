"""Building the star schema from clean occurrences: four dimensions and the fact table.

Row order (dinosaurs first, then occurrence_no) decides which row of a collection wins and how
surrogate keys are numbered, so keys repeat exactly on the same input. Dimensions are grouped
with partial aggregation, so a collection, place or taxon holding a large share of the rows
is reduced map-side. Keys are numbered with `dense_number`, which never sorts a whole dimension
in one task. The fact finds its taxon and location keys by a hash of their tuples, so that its rows are
shuffled without them; the planner broadcasts a dimension only once its size is known to be small, and
splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paleoframe import schemas as S
from paleoframe.functions import round_half_away
from paleoframe.operators.clean import CLEAN_OCCURRENCES_SQL
from paleoframe.operators.common import dense_number, materialize

TAXON_TUPLE = ["accepted_name", "accepted_rank", "phylum", "class", "taxon_order", "family", "genus", "dataset_type"]
LOCATION_TUPLE = ["lat", "lng", "cc", "state", "has_valid_coords"]
TIME_TUPLE = ["early_interval", "late_interval", "period_group"]
COLLECTION_ATTRS = ["formation", "geological_group"]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def collection_variants(clean: DataFrame) -> DataFrame:
    """Distinct (collection_no, formation, geological_group) with the row-order position of
    their first row (_r, _o) and their row count _n. A hash aggregate over the clean rows; the
    result holds a few rows per collection."""
    occ = F.col("occurrence_no")
    dino = F.col("dataset_type") == F.lit(S.DINOSAURIA)
    per = clean.groupBy("collection_no", *COLLECTION_ATTRS).agg(
        F.min(F.when(dino, occ)).alias("_od"), F.min(F.when(~dino, occ)).alias("_op"),
        F.count(F.lit(1)).alias("_n"))
    return per.select("collection_no", *COLLECTION_ATTRS,
                      F.when(F.col("_od").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("_r"),
                      F.coalesce("_od", "_op").alias("_o"), "_n")


def _first_variant() -> Column:
    return F.min(F.struct("_r", "_o", *COLLECTION_ATTRS)).alias("_first")


def dim_collection(clean: DataFrame) -> DataFrame:
    """One row per collection with formation and group of its first clean row in row order
    (ties: smallest formation, then group). The choice runs on the distinct variants of each
    collection, not on its rows."""
    return (collection_variants(clean).groupBy("collection_no").agg(_first_variant())
            .select("collection_no", *[F.col(f"_first.{c}").alias(c) for c in COLLECTION_ATTRS]))


def first_positions(clean: DataFrame, columns: list[str], wanted: Column | None = None) -> DataFrame:
    """Distinct tuples of `columns` with the row-order position of their first row as
    (_r dataset rank, _o occurrence_no). Written as two `min` over longs, not a `min` over a
    struct, so that Spark hash-aggregates instead of sorting every partition. With `wanted`, only
    tuples that have a row for which it is true."""
    occ = F.col("occurrence_no")
    dino = F.col("dataset_type") == F.lit(S.DINOSAURIA)
    firsts = clean.groupBy(*[_q(c) for c in columns]).agg(
        F.min(F.when(dino, occ)).alias("_od"), F.min(F.when(~dino, occ)).alias("_op"),
        F.max(F.lit(True) if wanted is None else wanted).alias("_wanted")).where("_wanted")
    return firsts.select(
        *columns, F.when(F.col("_od").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("_r"),
        F.coalesce("_od", "_op").alias("_o"))


def number_tuples(firsts: DataFrame, columns: list[str], key: str, blocks: int | None = None) -> DataFrame:
    """The tuples of `first_positions`, numbered 1..N by their first row in row order; tuples whose
    first rows tie are numbered by their values ascending, nulls first."""
    ties = [F.asc_nulls_first(_q(c)) for c in columns]
    return dense_number(firsts.select("_r", "_o", *[_q(c) for c in columns]), ["_r", "_o"], ties, key, blocks).select(key, *columns)


def dim_taxon(clean: DataFrame) -> DataFrame:
    return number_tuples(first_positions(clean, TAXON_TUPLE), TAXON_TUPLE, "taxon_key")


def dim_location(clean: DataFrame) -> DataFrame:
    return number_tuples(first_positions(clean, LOCATION_TUPLE), LOCATION_TUPLE, "location_key")


def dim_time(clean: DataFrame) -> DataFrame:
    return number_tuples(first_positions(clean, TIME_TUPLE), TIME_TUPLE, "time_key")


def lookup_key(rows: DataFrame, dim: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Adds `key` from `dim` by a many-to-one left join on all `columns`, null matching null.

    Null-safe equality still plans as a hash or sort-merge equi-join."""
    side = dim.select(F.col(key), *[_q(c).alias(f"_k_{c}") for c in columns])
    cond = None
    for c in columns:
        e = rows[f"`{c}`"].eqNullSafe(side[f"_k_{c}"])
        cond = e if cond is None else cond & e
    return rows.join(side, cond, "left").drop(*[f"_k_{c}" for c in columns])


FACT_COLUMNS = S.star_columns("fact_occurrence")


def tuple_hash(columns: list[str]) -> Column:
    """A 64-bit hash of the values of `columns`, in which a null differs from every value."""
    return F.xxhash64(*[part for c in columns for part in (_q(c), _q(c).isNull())])


def hashed_keys(dim: DataFrame, columns: list[str], key: str) -> DataFrame | None:
    """The keys of a dimension by `tuple_hash` of their tuples (`_<key>`), or None if two rows share a hash.

    They are written once, so that the planner knows their own size.
    """
    keys = materialize(dim.select(tuple_hash(columns).alias(f"_{key}"), key))
    shared = keys.groupBy(f"_{key}").count().where("count > 1")
    return keys if shared.isEmpty() else None


def fact_occurrence(clean: DataFrame, taxon: DataFrame, location: DataFrame, time: DataFrame) -> DataFrame:
    """One fact row per clean row: collection, surrogate keys, dataset and unrounded ages.

    The dimensions must hold every tuple of the clean rows. As no two tuples of a dimension share a hash,
    equal hashes then mean equal tuples; a dimension where some do is joined by the tuples themselves.
    """
    rows, by_hash = lookup_key(clean, time, TIME_TUPLE, "time_key"), {}
    for dim, columns, key in ((taxon, TAXON_TUPLE, "taxon_key"), (location, LOCATION_TUPLE, "location_key")):
        keys = hashed_keys(dim, columns, key)
        if keys is None:
            rows = lookup_key(rows, dim, columns, key)
        else:
            by_hash[f"_{key}"] = keys
            rows = rows.withColumn(f"_{key}", tuple_hash(columns))
    rows = rows.select(*[c for c in FACT_COLUMNS if f"_{c}" not in by_hash], *by_hash)
    for name, keys in by_hash.items():
        rows = rows.join(keys, name, "left")
    return rows.select(*FACT_COLUMNS)


NUMBERED_DIMENSIONS = {
    "dim_taxon": (TAXON_TUPLE, "taxon_key"),
    "dim_location": (LOCATION_TUPLE, "location_key"),
    "dim_time": (TIME_TUPLE, "time_key"),
}


def numbered_dimensions(clean: DataFrame, blocks: int | None = None) -> dict[str, DataFrame]:
    """dim_taxon, dim_location and dim_time from one scan of the clean rows.

    The three tuple sets are grouped together as grouping sets, so clean rows are read once and
    each distinct tuple is reduced map-side. Each dimension is then numbered and written by itself:
    the fact lookups and the dimension outputs read the tables instead of the clean rows, and the
    planner knows each one's own size when it chooses how to join it.
    """
    names = list(NUMBERED_DIMENSIONS)
    all_cols = [c for n in names for c in NUMBERED_DIMENSIONS[n][0]]
    occ = F.col("occurrence_no")
    dino = F.col("dataset_type") == F.lit(S.DINOSAURIA)
    rows = clean.select(*[_q(c) for c in all_cols], occ, dino.alias("_dino"))
    sets = [[_q(c) for c in NUMBERED_DIMENSIONS[n][0]] for n in names]
    firsts = rows.groupingSets(sets, *[_q(c) for c in all_cols]).agg(
        F.grouping_id().alias("_gid"),
        F.min(F.when(F.col("_dino"), occ)).alias("_od"), F.min(F.when(~F.col("_dino"), occ)).alias("_op"))
    firsts = materialize(firsts.select(
        "_gid", *all_cols, F.when(F.col("_od").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("_r"),
        F.coalesce("_od", "_op").alias("_o")))
    out = {}
    for i, name in enumerate(names):
        cols, key = NUMBERED_DIMENSIONS[name]
        gid = sum(1 << (len(all_cols) - 1 - j) for j, c in enumerate(all_cols) if c not in cols)
        out[name] = materialize(number_tuples(firsts.where(F.col("_gid") == F.lit(gid)), cols, key, blocks))
    return out


def build_star(clean: DataFrame) -> dict[str, DataFrame]:
    """The five star tables from clean rows, keyed by table name."""
    dims = numbered_dimensions(clean)
    taxon, location, time = dims["dim_taxon"], dims["dim_location"], dims["dim_time"]
    return {
        "fact_occurrence": fact_occurrence(clean, taxon, location, time),
        "dim_taxon": taxon,
        "dim_location": location,
        "dim_time": time,
        "dim_collection": dim_collection(clean),
    }


def denormalize(fact: DataFrame, taxon: DataFrame, location: DataFrame, time: DataFrame,
                collection: DataFrame) -> DataFrame:
    """Inner equi-joins of the fact with its four dimensions into one wide reporting table."""
    t = taxon.drop("dataset_type")
    out = (fact.join(t, "taxon_key").join(location, "location_key").join(time, "time_key")
           .join(collection, "collection_no"))
    return out.select(
        "occurrence_no", "collection_no", "dataset_type", "max_ma", "min_ma", "mid_ma",
        "accepted_name", "accepted_rank", "phylum", "class", "taxon_order", "family", "genus",
        "lat", "lng", "cc", "state", "has_valid_coords",
        "early_interval", "late_interval", "period_group", *COLLECTION_ATTRS)


RECONCILED_COLUMNS = [
    "collection_no", "dataset_type", "max_ma", "min_ma", "mid_ma",
    "accepted_name", "accepted_rank", "phylum", "class", "taxon_order", "family", "genus",
    "lat", "lng", "cc", "state", "has_valid_coords",
    "early_interval", "late_interval", "period_group", *COLLECTION_ATTRS,
]


JOINED_DIMENSIONS = {
    "dim_time": ("time_key", TIME_TUPLE),
    "dim_taxon": ("taxon_key", [c for c in TAXON_TUPLE if c != "dataset_type"]),
    "dim_location": ("location_key", LOCATION_TUPLE),
    "dim_collection": ("collection_no", COLLECTION_ATTRS),
}


def unequal_occurrences(clean: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Distinct occurrence_no whose clean rows aren't those that the star schema gives when joined together.

    Both sides are compared by a 64-bit hash of each row. A dimension adds the hash of its values to the
    fact rows that it is joined to, so that no row is shuffled with its values.
    """
    own = [c for c in FACT_COLUMNS if c in RECONCILED_COLUMNS]
    joined = star["fact_occurrence"].select("occurrence_no", *[key for key, _ in JOINED_DIMENSIONS.values()], tuple_hash(own).alias("_hash"))
    expected = tuple_hash(own)
    for name, (key, columns) in JOINED_DIMENSIONS.items():
        values = materialize(star[name].select(key, tuple_hash(columns).alias("_values")))
        joined = joined.join(values, key, "left").withColumn("_hash", F.xxhash64("_hash", "_values")).drop(key, "_values")
        expected = F.xxhash64(expected, tuple_hash(columns))
    sides = clean.select("occurrence_no", expected.alias("_hash"), F.lit(1).alias("_n")).union(
        joined.select("occurrence_no", "_hash", F.lit(-1).alias("_n")))
    return sides.groupBy("occurrence_no", "_hash").agg(F.sum("_n").alias("_n")).where("_n <> 0").select("occurrence_no").distinct()


def reconcile(clean: DataFrame, star: dict[str, DataFrame] | None = None) -> DataFrame:
    """Differences between the clean rows and the rows that the star schema gives when joined together.

    `star` is built from the clean rows if it isn't given. Only the rows of `unequal_occurrences` are compared
    by value: equal rows of both sides cancel out in one aggregate. What is left is paired by occurrence in the
    order of its values and compared column by column. Output: one row per differing value. A clean row without
    a fact row, and a fact row too many, differ in every value that they have.
    """
    star = star or build_star(clean)
    star = star | {name: materialize(star[name]) for name in ("fact_occurrence", "dim_collection")}
    unequal = materialize(unequal_occurrences(clean, star).withColumnRenamed("occurrence_no", "_unequal"))
    clean = clean.join(unequal, F.col("occurrence_no").eqNullSafe(F.col("_unequal")), "left_semi")
    fact = materialize(star["fact_occurrence"].join(unequal, F.col("occurrence_no").eqNullSafe(F.col("_unequal")), "left_semi"))
    joined = fact
    for name, (key, columns) in JOINED_DIMENSIONS.items():
        needed = star[name].join(fact.select(key), key, "left_semi")
        joined = joined.join(needed.select(key, *[_q(c) for c in columns]), key, "left")
    columns = [_q(c) for c in RECONCILED_COLUMNS]
    sides = clean.select("occurrence_no", *columns, F.lit(1).alias("_n")).union(
        joined.select("occurrence_no", *columns, F.lit(-1).alias("_n")))
    left = sides.groupBy("occurrence_no", *columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").select(
        "occurrence_no", F.struct(*columns).alias("_row"), (F.col("_n") > 0).alias("_clean"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_n"))).alias("_copy"))
    place = F.row_number().over(Window.partitionBy("occurrence_no", "_clean").orderBy("_row", "_copy"))
    pairs = left.withColumn("_place", place).groupBy("occurrence_no", "_place").agg(
        F.max(F.when(F.col("_clean"), F.col("_row"))).alias("c"), F.max(F.when(~F.col("_clean"), F.col("_row"))).alias("s"))
    found = F.array_compact(F.array(*[
        F.when(~F.col("c")[c].eqNullSafe(F.col("s")[c]), F.struct(
            F.lit(c).alias("column_name"), F.col("c")[c].cast("string").alias("clean_value"), F.col("s")[c].cast("string").alias("star_value")))
        for c in RECONCILED_COLUMNS]))
    return pairs.select("occurrence_no", F.inline(found))


def collection_conflicts(clean: DataFrame) -> DataFrame:
    """Collections whose clean rows hold more than one (formation, group) pair, with the pair the
    collection dimension keeps; computed from the distinct variants of each collection."""
    per = collection_variants(clean).groupBy("collection_no").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"), _first_variant())
    return per.where(F.col("n_variants") > 1).select(
        "collection_no", F.col("n_rows").cast("bigint"), F.col("n_variants").cast("bigint"),
        F.col("_first.formation").alias("kept_formation"),
        F.col("_first.geological_group").alias("kept_geological_group"))


def typed_star(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The star tables with the relational targets' fixed precisions: ages decimal(7,2),
    coordinates decimal(9,6), both rounded half away from zero; other columns unchanged."""
    out = {}
    for name, df in star.items():
        widths = S.NUMERIC_WIDTHS.get(name, {})
        out[name] = df.select(*[
            round_half_away(c, widths[c][1]).cast(f"decimal({widths[c][0]},{widths[c][1]})").alias(c)
            if c in widths else _q(c) for c in df.columns])
    return out


def typed_fact(fact: DataFrame, precision: tuple[int, int] = S.AGE_PRECISION) -> DataFrame:
    """Ages as fixed-precision decimals, rounded half away from zero after the midpoint."""
    p, s = precision
    dec = f"decimal({p},{s})"
    return fact.select(
        "occurrence_no", "collection_no", "taxon_key", "location_key", "time_key", "dataset_type",
        *[round_half_away(c, s).cast(dec).alias(c) for c in ["max_ma", "min_ma", "mid_ma"]])


# ---------------------------------------------------------------------------------------------
# Equivalent DuckDB SQL, over the raw tables (built star) or the wh_ tables (loaded star).
# ---------------------------------------------------------------------------------------------

_ORDERED = (f"c AS ({CLEAN_OCCURRENCES_SQL}),\n"
            "o AS (SELECT *, CASE WHEN dataset_type = 'Dinosauria' THEN 0 ELSE 1 END AS r FROM c)")

DIM_COLLECTION_SQL = f"""WITH {_ORDERED},
m AS (SELECT collection_no, min(struct_pack(r := r, o := occurrence_no, f := formation, g := geological_group)) AS k
      FROM o GROUP BY collection_no)
SELECT collection_no, k.f AS formation, k.g AS geological_group FROM m"""


def _dim_sql(columns: list[str], key: str) -> str:
    cols = ", ".join(f'"{c}"' for c in columns)
    order = ", ".join(f'"{c}" ASC NULLS FIRST' for c in columns)
    return f"""WITH {_ORDERED},
f AS (SELECT {cols}, min(struct_pack(r := r, o := occurrence_no)) AS k FROM o GROUP BY {cols})
SELECT row_number() OVER (ORDER BY k.r, k.o, {order})::BIGINT AS {key}, {cols} FROM f"""


DIM_TAXON_SQL = _dim_sql(TAXON_TUPLE, "taxon_key")
DIM_LOCATION_SQL = _dim_sql(LOCATION_TUPLE, "location_key")
DIM_TIME_SQL = _dim_sql(TIME_TUPLE, "time_key")


def _fact_sql(select: str) -> str:
    def on(alias: str, cols: list[str]) -> str:
        return " AND ".join(f'c."{x}" IS NOT DISTINCT FROM {alias}."{x}"' for x in cols)

    return f"""WITH c AS ({CLEAN_OCCURRENCES_SQL}),
t AS ({DIM_TAXON_SQL}), l AS ({DIM_LOCATION_SQL}), m AS ({DIM_TIME_SQL})
SELECT {select}
FROM c LEFT JOIN t ON {on('t', TAXON_TUPLE)} LEFT JOIN l ON {on('l', LOCATION_TUPLE)} LEFT JOIN m ON {on('m', TIME_TUPLE)}"""


FACT_OCCURRENCE_SQL = _fact_sql(
    "c.occurrence_no, c.collection_no, t.taxon_key, l.location_key, m.time_key, c.dataset_type, c.max_ma, c.min_ma, c.mid_ma")

TYPED_EXPORT_SQL = _fact_sql(
    "c.occurrence_no, c.collection_no, t.taxon_key, l.location_key, m.time_key, c.dataset_type, "
    + ", ".join(f"CAST(CAST(c.{x} AS VARCHAR) AS DECIMAL(7,2)) AS {x}" for x in ["max_ma", "min_ma", "mid_ma"]))

# Taxon, place and time columns return unchanged through their keys by construction, so only the
# collection attributes, which the dimension takes from one row, are compared here.
STAR_RECONCILIATION_SQL = f"""WITH c AS ({CLEAN_OCCURRENCES_SQL}), d AS ({DIM_COLLECTION_SQL})
SELECT c.occurrence_no, 'formation' AS column_name, c.formation AS clean_value, d.formation AS star_value
FROM c JOIN d USING (collection_no) WHERE c.formation IS DISTINCT FROM d.formation
UNION ALL
SELECT c.occurrence_no, 'geological_group', c.geological_group, d.geological_group
FROM c JOIN d USING (collection_no) WHERE c.geological_group IS DISTINCT FROM d.geological_group"""

COLLECTION_FORMATION_CONFLICTS_SQL = f"""WITH {_ORDERED},
g AS (SELECT collection_no, count(*) AS n_rows, count(DISTINCT (formation, geological_group)) AS n_variants,
             min(struct_pack(r := r, o := occurrence_no, f := formation, g := geological_group)) AS k
      FROM o GROUP BY collection_no)
SELECT collection_no, n_rows::BIGINT AS n_rows, n_variants::BIGINT AS n_variants, k.f AS kept_formation,
       k.g AS kept_geological_group FROM g WHERE n_variants > 1"""

STAR_DENORMALIZE_SQL = """SELECT f.occurrence_no, f.collection_no, f.dataset_type, f.max_ma, f.min_ma, f.mid_ma,
       t.accepted_name, t.accepted_rank, t.phylum, t.class, t.taxon_order, t.family, t.genus,
       l.lat, l.lng, l.cc, l.state, l.has_valid_coords, m.early_interval, m.late_interval, m.period_group,
       k.formation, k.geological_group
FROM wh_fact_occurrence f JOIN wh_dim_taxon t ON f.taxon_key = t.taxon_key
JOIN wh_dim_location l ON f.location_key = l.location_key JOIN wh_dim_time m ON f.time_key = m.time_key
JOIN wh_dim_collection k ON f.collection_no = k.collection_no"""
