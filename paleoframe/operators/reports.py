"""Reports over clean occurrences: the tables behind the charts, the dashboard measures and the
research questions (co-presence, diversity over time, geographic range, peak diversity).

All reports are grouped aggregates with partial aggregation before the shuffle; rankings and
period domains are applied to the aggregated rows only. A "cell" is the 5-degree map square
(floor(lat / 5), floor(lng / 5)) of a row with both coordinates; "known" excludes the fill
label 'Unknown', compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paleoframe import schemas as S
from paleoframe.functions import cell_lat, cell_lng, is_known, period_rank, safe_share, timeline_bin
from paleoframe.operators.clean import CLEAN_OCCURRENCES_SQL as _CLEAN
from paleoframe.operators.common import materialize, separated_pairs, top_k, unpivot
from paleoframe.operators.dashboard import restrict

CELL_DEGREES = 5.0


def _is(dataset_type: str) -> Column:
    return F.col("dataset_type") == F.lit(dataset_type)


def with_cell(clean: DataFrame, degrees: float = CELL_DEGREES) -> DataFrame:
    """Rows with both coordinates and their map cell."""
    return (clean.where(F.col("has_valid_coords"))
            .withColumn("cell_lat", cell_lat("lat", degrees)).withColumn("cell_lng", cell_lng("lng", degrees)))


def dataset_period_domain(clean: DataFrame) -> DataFrame:
    """Every (dataset_type, period_group) pair, so that absent pairs report zero."""
    return clean.sparkSession.createDataFrame(
        [(d, p) for d in S.DATASET_TYPES for p in S.PERIODS], "dataset_type string, period_group string")


def occurrences_by_period(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("dataset_type", "period_group").agg(F.count(F.lit(1)).alias("n"))
    return (dataset_period_domain(clean).join(counts, ["dataset_type", "period_group"], "left")
            .select("dataset_type", "period_group", period_rank("period_group").cast("bigint").alias("period_rank"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def genus_diversity(clean: DataFrame) -> DataFrame:
    """Distinct known genera per dataset and period, zero for absent pairs."""
    counts = (clean.where(is_known("genus")).groupBy("dataset_type", "period_group")
              .agg(F.count_distinct("genus").alias("n_genera")))
    return (dataset_period_domain(clean).join(counts, ["dataset_type", "period_group"], "left")
            .select("dataset_type", "period_group", period_rank("period_group").cast("bigint").alias("period_rank"),
                    F.coalesce("n_genera", F.lit(0)).cast("bigint").alias("n_genera")))


def occurrence_timeline(clean: DataFrame) -> DataFrame:
    """Rows per dataset in right-closed 5 Ma bins of mid_ma between 66 and 251; empty bins omitted."""
    binned = clean.select("dataset_type", timeline_bin("mid_ma").alias("bin_start")).where(F.col("bin_start").isNotNull())
    return binned.groupBy("dataset_type", "bin_start").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def timeline_domain(clean: DataFrame, start: int = 66, last: int = 246, width: int = 5) -> DataFrame:
    return clean.sparkSession.range(start, last + 1, width).select(F.col("id").alias("bin_start"))


def diversity_trend(clean: DataFrame, dataset_type: str = S.PLANTAE) -> DataFrame:
    """Known genera of one dataset per timeline bin (all 37 bins), and the change from the next
    older bin (bin_start + 5); the window runs over the 37 aggregated rows only."""
    rows = clean.where(_is(dataset_type) & is_known("genus")).select(timeline_bin("mid_ma").alias("bin_start"), "genus")
    counts = (rows.where(F.col("bin_start").isNotNull()).groupBy("bin_start")
              .agg(F.count_distinct("genus").alias("n_genera")))
    full = timeline_domain(clean).join(counts, "bin_start", "left").select(
        "bin_start", F.coalesce("n_genera", F.lit(0)).cast("bigint").alias("n_genera"))
    older = F.lead("n_genera").over(Window.orderBy("bin_start"))
    return full.select("bin_start", "n_genera", (F.col("n_genera") - older).cast("bigint").alias("change"))


def phylum_composition(clean: DataFrame, k: int = 5) -> DataFrame:
    """Plant rows per period for the k most frequent known phyla (chosen over all periods).

    A pair with no rows is 0; a period with no row of any chosen phylum is null throughout.
    """
    plants = clean.where(_is(S.PLANTAE) & is_known("phylum"))
    per = plants.groupBy("period_group", "phylum").agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("phylum").agg(F.sum("n").alias("total"))
    top = top_k(totals, [], [F.desc("total"), F.asc("phylum")], k, rank_col="phylum_rank")
    grid = top.select("phylum", "phylum_rank", F.explode(F.array(*[F.lit(p) for p in S.PERIODS])).alias("period_group"))
    cells = grid.join(per, ["period_group", "phylum"], "left")
    any_row = F.max(F.col("n").isNotNull()).over(Window.partitionBy("period_group"))
    return cells.select(
        "period_group", period_rank("period_group").cast("bigint").alias("period_rank"), "phylum",
        F.col("phylum_rank").cast("bigint"),
        F.when(any_row, F.coalesce("n", F.lit(0))).cast("bigint").alias("n"))


def top_countries_per_dataset(clean: DataFrame, k: int = 15) -> DataFrame:
    counts = clean.groupBy("dataset_type", "cc").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return top_k(counts, ["dataset_type"], [F.desc("n"), F.asc("cc")], k).select("dataset_type", "rank", "cc", "n")


def map_points(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("has_valid_coords")).select("occurrence_no", "dataset_type", "lng", "lat")


def _most_frequent(clean: DataFrame, by: str, column: str, alias: str) -> DataFrame:
    """The most frequent value per group, ties to the smallest value: counts first, then one
    `min_by` per group, both partially aggregated."""
    counts = clean.groupBy(by, column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(by).agg(F.min_by(column, F.struct(-F.col("_n"), F.col(column))).alias(alias))


def dashboard_kpis(clean: DataFrame) -> DataFrame:
    head = clean.groupBy("dataset_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_occurrences"),
        F.count_distinct("cc").cast("bigint").alias("n_countries"),
        safe_share(F.count_if("has_valid_coords"), F.count(F.lit(1))).alias("coords_share"))
    return (head.join(_most_frequent(clean, "dataset_type", "early_interval", "top_interval"), "dataset_type", "left")
            .join(_most_frequent(clean, "dataset_type", "cc", "top_country"), "dataset_type", "left"))


def dashboard_slice(clean: DataFrame, periods: Sequence[str] = ("Jurassic", "Cretaceous"),
                    datasets: Sequence[str] = (S.DINOSAURIA, S.PLANTAE),
                    countries: Sequence[str] = ("US", "CN", "AR")) -> DataFrame:
    """Rows whose period, dataset and country are in the given lists; an empty list keeps all."""
    return restrict(clean, periods, datasets, countries).select(
        "occurrence_no", "dataset_type", "period_group", "cc", "accepted_name", "genus",
        "mid_ma", "lat", "lng")


def map_density(clean: DataFrame, degrees: float = CELL_DEGREES) -> DataFrame:
    return (with_cell(clean, degrees).groupBy("dataset_type", "cell_lat", "cell_lng")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def compare_datasets(clean: DataFrame, dimensions: Sequence[str] = ("cc", "early_interval")) -> DataFrame:
    """Dinosaur and plant counts side by side for each value of each dimension, one aggregate."""
    long = unpivot(clean, ["dataset_type"], list(dimensions), "dimension", "value", cast="string")
    return (long.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count_if(_is(S.DINOSAURIA)).cast("bigint").alias("n_dinosauria"),
        F.count_if(_is(S.PLANTAE)).cast("bigint").alias("n_plantae")))


def top_taxa(clean: DataFrame, k: int = 10, columns: Sequence[str] = ("genus", "family", "accepted_name")) -> DataFrame:
    """Top k known values of each taxon column per dataset, and the top k countries overall."""
    long = unpivot(clean, ["dataset_type"], list(columns), "column_name", "value")
    per = (long.where(is_known("value")).groupBy("dataset_type", "column_name", "value")
           .agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    countries = (clean.where(is_known("cc")).groupBy(F.col("cc").alias("value"))
                 .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
                 .select(F.lit("All").alias("dataset_type"), F.lit("cc").alias("column_name"), "value", "n"))
    ranked = top_k(per.unionByName(countries), ["dataset_type", "column_name"], [F.desc("n"), F.asc("value")], k)
    return ranked.select("dataset_type", "column_name", "rank", "value", "n")


def missing_coords_breakdown(clean: DataFrame) -> DataFrame:
    per = clean.groupBy("dataset_type", "cc").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.count_if(~F.col("has_valid_coords")).cast("bigint").alias("n_missing"))
    return per.withColumn("missing_share", safe_share("n_missing", "n_rows"))


def copresence_cells(clean: DataFrame, degrees: float = CELL_DEGREES) -> DataFrame:
    per = with_cell(clean, degrees).groupBy("cell_lat", "cell_lng", "period_group").agg(
        F.count_if(_is(S.DINOSAURIA)).cast("bigint").alias("n_dinosauria"),
        F.count_if(_is(S.PLANTAE)).cast("bigint").alias("n_plantae"))
    return per.where((F.col("n_dinosauria") > 0) & (F.col("n_plantae") > 0))


def overlapping_pairs(rows: DataFrame, keys: list[str], block_ma: float = 1.0) -> DataFrame:
    """Per `keys`, the number of (dinosaur row, plant row) pairs with equal keys whose age
    intervals overlap: a.min < b.max and b.min < a.max, or identical intervals. Touching
    intervals do not count. `rows` need dataset_type, min_ma, max_ma (non-null) and the keys.

    No pair of rows is formed. Rows are reduced to distinct (keys, dataset, min, max) with a
    count. For proper intervals (min < max) the overlapping pairs are all pairs minus those with
    a.max <= b.min minus those with b.max <= a.min (the two cannot both hold); all three come from
    one ordered list of interval ends and starts with running weights. Flat intervals
    (min >= max, data errors) are few; each distinct one is matched against the other dataset's
    distinct intervals with the same keys.
    """
    iv = rows.groupBy(*keys, F.when(_is(S.DINOSAURIA), 0).otherwise(1).alias("side"),
                      F.col("min_ma").alias("lo"), F.col("max_ma").alias("hi")).agg(F.count(F.lit(1)).alias("n"))
    iv = materialize(iv)
    proper = F.col("lo") < F.col("hi")
    apart = separated_pairs(iv.withColumn("w", F.when(proper, F.col("n")).otherwise(F.lit(0))), keys, block_ma)
    core = apart.select(*keys, (F.col("wa") * F.col("wb") - F.col("a_first") - F.col("b_first")).alias("n"))

    # Pairs with a flat member: x is flat; y is proper, or flat on the plant side (counted once).
    x = iv.where(~proper).select(*keys, *[F.col(c).alias(f"x_{c}") for c in ("side", "lo", "hi", "n")])
    y = iv.select(*keys, *[F.col(c).alias(f"y_{c}") for c in ("side", "lo", "hi", "n")])
    j = x.join(y, keys).where(F.col("x_side") != F.col("y_side"))
    y_flat = F.col("y_lo") >= F.col("y_hi")
    once = ~y_flat | (F.col("x_side") == 0)
    strict = (F.col("y_lo") < F.col("x_hi")) & (F.col("x_lo") < F.col("y_hi"))
    same = y_flat & (F.col("x_lo") == F.col("y_lo")) & (F.col("x_hi") == F.col("y_hi"))
    flat = j.where(once & (strict | same)).select(*keys, (F.col("x_n") * F.col("y_n")).alias("n"))

    return (core.unionByName(flat).groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n_pairs"))
            .where(F.col("n_pairs") > 0))


def _dated_cells(clean: DataFrame, degrees: float) -> DataFrame:
    return with_cell(clean, degrees).where(F.col("min_ma").isNotNull() & F.col("max_ma").isNotNull())


def copresence_age_overlap(clean: DataFrame, degrees: float = CELL_DEGREES, block_ma: float = 1.0) -> DataFrame:
    """Per map cell, the dinosaur-plant occurrence pairs whose age intervals overlap (see
    `overlapping_pairs`); rows without both ages are left out."""
    return overlapping_pairs(_dated_cells(clean, degrees), ["cell_lat", "cell_lng"], block_ma)


def copresence_age_overlap_by_period(clean: DataFrame, degrees: float = CELL_DEGREES,
                                     block_ma: float = 1.0) -> DataFrame:
    """As `copresence_age_overlap`, split by the plant row's period: each dinosaur row stands in
    all three periods (a bounded threefold copy), each plant row in its own, so a pair is counted
    under its plant's period. The period totals of a cell sum to its overall count."""
    rows = _dated_cells(clean, degrees)
    every = F.array(*[F.lit(p) for p in S.PERIODS])
    rows = rows.select("dataset_type", "min_ma", "max_ma", "cell_lat", "cell_lng", F.explode(
        F.when(_is(S.DINOSAURIA), every).otherwise(F.array(F.col("period_group")))).alias("period_group"))
    return overlapping_pairs(rows, ["cell_lat", "cell_lng", "period_group"], block_ma)


def shared_sites(clean: DataFrame) -> DataFrame:
    """Known formations, and collections, that hold rows of both datasets."""
    def by(site_kind: str, column: Column, cond: Column) -> DataFrame:
        per = clean.where(cond).groupBy(column.alias("site")).agg(
            F.count_if(_is(S.DINOSAURIA)).cast("bigint").alias("n_dinosauria"),
            F.count_if(_is(S.PLANTAE)).cast("bigint").alias("n_plantae"))
        return (per.where((F.col("n_dinosauria") > 0) & (F.col("n_plantae") > 0))
                .select(F.lit(site_kind).alias("site_kind"), "site", "n_dinosauria", "n_plantae"))

    return (by("formation", F.col("formation"), is_known("formation"))
            .unionByName(by("collection", F.col("collection_no").cast("string"), F.col("collection_no").isNotNull())))


def taxon_geographic_range(clean: DataFrame, degrees: float = CELL_DEGREES, rank: str = "species") -> DataFrame:
    """Countries, cells and latitude span of each species-rank name."""
    valid = F.col("has_valid_coords")
    rows = clean.where(F.col("accepted_rank") == F.lit(rank))
    return rows.groupBy("dataset_type", "accepted_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_occurrences"),
        F.count_distinct("cc").cast("bigint").alias("n_countries"),
        F.count_distinct(F.when(valid, cell_lat("lat", degrees)), F.when(valid, cell_lng("lng", degrees)))
        .cast("bigint").alias("n_cells"),
        (F.max(F.when(valid, F.col("lat"))) - F.min(F.when(valid, F.col("lat")))).alias("lat_span"))


def peak_biodiversity(clean: DataFrame) -> DataFrame:
    """Periods ranked by distinct known (dataset, genus) pairs; ties share a rank."""
    counts = (clean.where(is_known("genus")).groupBy("period_group")
              .agg(F.count_distinct("dataset_type", "genus").alias("n_taxa")))
    periods = clean.sparkSession.createDataFrame([(p,) for p in S.PERIODS], "period_group string")
    full = periods.join(counts, "period_group", "left").select(
        "period_group", F.coalesce("n_taxa", F.lit(0)).cast("bigint").alias("n_taxa"))
    # Three rows: a single-partition window is fine.
    return full.withColumn("rank", F.rank().over(Window.orderBy(F.desc("n_taxa"))).cast("bigint"))


def diversity_by_cell_period(clean: DataFrame, degrees: float = CELL_DEGREES) -> DataFrame:
    return (with_cell(clean, degrees).groupBy("dataset_type", "period_group", "cell_lat", "cell_lng").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_occurrences"),
        F.count_distinct(F.when(is_known("genus"), F.col("genus"))).cast("bigint").alias("n_genera")))


def approx_genus_diversity_by_cell(clean: DataFrame, degrees: float = CELL_DEGREES, rsd: float = 0.01) -> DataFrame:
    """As `diversity_by_cell_period`, with the genus count from a sketch (relative standard deviation
    `rsd`) that stays small for cells with few genera, for inputs too large for exact sets."""
    sketch = F.hll_sketch_agg(F.when(is_known("genus"), F.col("genus")), F.lit(math.ceil(2 * math.log2(1.04 / rsd))))
    return (with_cell(clean, degrees).groupBy("dataset_type", "period_group", "cell_lat", "cell_lng").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_occurrences"),
        F.hll_sketch_estimate(sketch).cast("double").alias("n_genera_est")))


def copresence_by_country(clean: DataFrame) -> DataFrame:
    known = is_known("genus")
    per = clean.groupBy("cc", "period_group").agg(
        F.count_if(_is(S.DINOSAURIA)).cast("bigint").alias("n_dinosauria"),
        F.count_if(_is(S.PLANTAE)).cast("bigint").alias("n_plantae"),
        F.count_distinct(F.when(_is(S.DINOSAURIA) & known, F.col("genus"))).cast("bigint").alias("genera_dinosauria"),
        F.count_distinct(F.when(_is(S.PLANTAE) & known, F.col("genus"))).cast("bigint").alias("genera_plantae"))
    return per.where((F.col("n_dinosauria") > 0) & (F.col("n_plantae") > 0))



def genus_stratigraphic_range(clean: DataFrame) -> DataFrame:
    """First and last appearance of each known genus per dataset: the oldest max_ma and the
    youngest min_ma of its rows (rows without ages are ignored for them), the span between, and
    its number of rows and collections."""
    per = clean.where(is_known("genus")).groupBy("dataset_type", "genus").agg(
        F.max("max_ma").alias("first_appearance_ma"), F.min("min_ma").alias("last_appearance_ma"),
        F.count(F.lit(1)).cast("bigint").alias("n_occurrences"),
        F.count_distinct("collection_no").cast("bigint").alias("n_collections"))
    return per.select("dataset_type", "genus", "first_appearance_ma", "last_appearance_ma",
                      (F.col("first_appearance_ma") - F.col("last_appearance_ma")).alias("range_ma"),
                      "n_occurrences", "n_collections")


def range_through_diversity(clean: DataFrame, start: int = 66, last: int = 246, width: int = 5) -> DataFrame:
    """Known genera per dataset and timeline bin (e, e + width], counting a genus in every bin
    its range [last appearance, first appearance] reaches, not only where it was found.

    Each genus range is expanded to the bins it touches (at most the number of bins, so bounded
    whatever the data), then counted per bin; every bin of both datasets is reported.
    """
    ranges = (genus_stratigraphic_range(clean)
              .where(F.col("first_appearance_ma").isNotNull() & F.col("last_appearance_ma").isNotNull())
              .select("dataset_type", F.col("last_appearance_ma").alias("lo"), F.col("first_appearance_ma").alias("hi")))
    n_bins = (last - start) // width + 1
    k_lo = F.greatest(F.lit(0), F.floor((F.col("lo") - F.lit(start + width)) / F.lit(width)).cast("int"))
    k_hi = F.least(F.lit(n_bins - 1), F.ceil((F.col("hi") - F.lit(start)) / F.lit(width)).cast("int"))
    edges = ranges.where(k_lo <= k_hi).select(
        "dataset_type", "lo", "hi", F.explode(F.sequence(k_lo, k_hi)).alias("_k"))
    edges = edges.select("dataset_type", "lo", "hi", (F.lit(start) + F.lit(width) * F.col("_k")).cast("bigint").alias("bin_start"))
    hits = edges.where((F.col("lo") <= F.col("bin_start") + F.lit(width)) & (F.col("hi") > F.col("bin_start")))
    counts = hits.groupBy("dataset_type", "bin_start").agg(F.count(F.lit(1)).alias("n"))
    domain = timeline_domain(clean, start, last, width).select(
        F.explode(F.array(*[F.lit(d) for d in S.DATASET_TYPES])).alias("dataset_type"), "bin_start")
    return (domain.join(counts, ["dataset_type", "bin_start"], "left")
            .select("dataset_type", "bin_start", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_genera")))

# ---------------------------------------------------------------------------------------------
# Equivalent DuckDB SQL for the reports above, over the raw tables registered by name.
# ---------------------------------------------------------------------------------------------

_C = f"c AS ({_CLEAN})"
_DP = """dp AS (SELECT * FROM (VALUES ('Dinosauria'), ('Plantae')) d(dataset_type),
                (VALUES ('Triassic', 1), ('Jurassic', 2), ('Cretaceous', 3)) p(period_group, period_rank))"""
_CELL = "floor(lat / 5)::BIGINT AS cell_lat, floor(lng / 5)::BIGINT AS cell_lng"
_BIN = "CASE WHEN mid_ma > 66 AND mid_ma <= 251 THEN (66 + 5 * (ceil((mid_ma - 66) / 5) - 1))::BIGINT END"
_KNOWN = "IS DISTINCT FROM 'Unknown'"

OCCURRENCES_BY_PERIOD_SQL = f"""WITH {_C}, {_DP},
n AS (SELECT dataset_type, period_group, count(*) AS n FROM c GROUP BY 1, 2)
SELECT dataset_type, period_group, period_rank::BIGINT AS period_rank, coalesce(n, 0)::BIGINT AS n
FROM dp LEFT JOIN n USING (dataset_type, period_group)"""

GENUS_DIVERSITY_SQL = f"""WITH {_C}, {_DP},
n AS (SELECT dataset_type, period_group, count(DISTINCT genus) AS n FROM c WHERE genus {_KNOWN} GROUP BY 1, 2)
SELECT dataset_type, period_group, period_rank::BIGINT AS period_rank, coalesce(n, 0)::BIGINT AS n_genera
FROM dp LEFT JOIN n USING (dataset_type, period_group)"""

OCCURRENCE_TIMELINE_SQL = f"""WITH {_C}
SELECT dataset_type, {_BIN} AS bin_start, count(*)::BIGINT AS n FROM c WHERE {_BIN} IS NOT NULL GROUP BY 1, 2"""

DIVERSITY_TREND_SQL = f"""WITH {_C},
b AS (SELECT range AS bin_start FROM range(66, 247, 5)),
n AS (SELECT {_BIN} AS bin_start, count(DISTINCT genus) AS n FROM c
      WHERE dataset_type = 'Plantae' AND genus {_KNOWN} AND {_BIN} IS NOT NULL GROUP BY 1),
f AS (SELECT b.bin_start, coalesce(n.n, 0) AS n_genera FROM b LEFT JOIN n USING (bin_start))
SELECT bin_start::BIGINT AS bin_start, n_genera::BIGINT AS n_genera,
       (n_genera - lead(n_genera) OVER (ORDER BY bin_start))::BIGINT AS change FROM f"""

PHYLUM_COMPOSITION_SQL = f"""WITH {_C},
p AS (SELECT period_group, phylum, count(*) AS n FROM c WHERE dataset_type = 'Plantae' AND phylum {_KNOWN} GROUP BY 1, 2),
t AS (SELECT phylum, row_number() OVER (ORDER BY sum(n) DESC, phylum) AS phylum_rank FROM p GROUP BY phylum),
top AS (SELECT * FROM t WHERE phylum_rank <= 5),
per AS (SELECT * FROM (VALUES ('Triassic', 1), ('Jurassic', 2), ('Cretaceous', 3)) v(period_group, period_rank)),
g AS (SELECT per.period_group, per.period_rank, top.phylum, top.phylum_rank, p.n
      FROM per CROSS JOIN top LEFT JOIN p ON p.period_group = per.period_group AND p.phylum = top.phylum)
SELECT period_group, period_rank::BIGINT AS period_rank, phylum, phylum_rank::BIGINT AS phylum_rank,
       CASE WHEN count(n) OVER (PARTITION BY period_group) > 0 THEN coalesce(n, 0) END::BIGINT AS n FROM g"""

TOP_COUNTRIES_PER_DATASET_SQL = f"""WITH {_C},
n AS (SELECT dataset_type, cc, count(*) AS n FROM c GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_type ORDER BY n DESC, cc) AS rank FROM n)
SELECT dataset_type, rank::BIGINT AS rank, cc, n::BIGINT AS n FROM r WHERE rank <= 15"""

MAP_POINTS_SQL = f"""WITH {_C} SELECT occurrence_no, dataset_type, lng, lat FROM c WHERE has_valid_coords"""

DASHBOARD_KPIS_SQL = f"""WITH {_C},
i AS (SELECT dataset_type, early_interval AS v, count(*) AS n FROM c GROUP BY 1, 2),
k AS (SELECT dataset_type, cc AS v, count(*) AS n FROM c GROUP BY 1, 2),
ti AS (SELECT dataset_type, arg_min(v, (-n, v)) AS top_interval FROM i GROUP BY 1),
tk AS (SELECT dataset_type, arg_min(v, (-n, v)) AS top_country FROM k GROUP BY 1),
h AS (SELECT dataset_type, count(*) AS n_occurrences, count(DISTINCT cc) AS n_countries,
             (count(*) FILTER (WHERE has_valid_coords))::DOUBLE / count(*) AS coords_share FROM c GROUP BY 1)
SELECT dataset_type, n_occurrences::BIGINT AS n_occurrences, n_countries::BIGINT AS n_countries, coords_share,
       top_interval, top_country FROM h LEFT JOIN ti USING (dataset_type) LEFT JOIN tk USING (dataset_type)"""

DASHBOARD_SLICE_SQL = f"""WITH {_C}
SELECT occurrence_no, dataset_type, period_group, cc, accepted_name, genus, mid_ma, lat, lng FROM c
WHERE period_group IN ('Jurassic', 'Cretaceous') AND dataset_type IN ('Dinosauria', 'Plantae') AND cc IN ('US', 'CN', 'AR')"""

MAP_DENSITY_SQL = f"""WITH {_C}
SELECT dataset_type, {_CELL}, count(*)::BIGINT AS n FROM c WHERE has_valid_coords GROUP BY 1, 2, 3"""

COMPARE_DATASETS_SQL = f"""WITH {_C}
SELECT 'cc' AS dimension, cc AS value, count(*) FILTER (WHERE dataset_type = 'Dinosauria')::BIGINT AS n_dinosauria,
       count(*) FILTER (WHERE dataset_type = 'Plantae')::BIGINT AS n_plantae FROM c WHERE cc IS NOT NULL GROUP BY cc
UNION ALL
SELECT 'early_interval', early_interval, count(*) FILTER (WHERE dataset_type = 'Dinosauria'),
       count(*) FILTER (WHERE dataset_type = 'Plantae') FROM c WHERE early_interval IS NOT NULL GROUP BY early_interval"""

TOP_TAXA_SQL = f"""WITH {_C},
f AS (SELECT dataset_type, 'genus' AS column_name, genus AS value, count(*) AS n FROM c WHERE genus {_KNOWN} GROUP BY 1, 3
      UNION ALL SELECT dataset_type, 'family', family, count(*) FROM c WHERE family {_KNOWN} GROUP BY 1, 3
      UNION ALL SELECT dataset_type, 'accepted_name', accepted_name, count(*) FROM c WHERE accepted_name {_KNOWN} GROUP BY 1, 3
      UNION ALL SELECT 'All', 'cc', cc, count(*) FROM c WHERE cc {_KNOWN} GROUP BY 3),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_type, column_name ORDER BY n DESC, value) AS rank FROM f)
SELECT dataset_type, column_name, rank::BIGINT AS rank, value, n::BIGINT AS n FROM r WHERE rank <= 10"""

MISSING_COORDS_BREAKDOWN_SQL = f"""WITH {_C}
SELECT dataset_type, cc, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE NOT has_valid_coords)::BIGINT AS n_missing,
       (count(*) FILTER (WHERE NOT has_valid_coords))::DOUBLE / count(*) AS missing_share FROM c GROUP BY 1, 2"""

COPRESENCE_CELLS_SQL = f"""WITH {_C},
n AS (SELECT {_CELL}, period_group, count(*) FILTER (WHERE dataset_type = 'Dinosauria') AS d,
             count(*) FILTER (WHERE dataset_type = 'Plantae') AS p FROM c WHERE has_valid_coords GROUP BY 1, 2, 3)
SELECT cell_lat, cell_lng, period_group, d::BIGINT AS n_dinosauria, p::BIGINT AS n_plantae FROM n WHERE d > 0 AND p > 0"""

# Brute force over all pairs: fine as a check on small tables.
COPRESENCE_AGE_OVERLAP_SQL = f"""WITH {_C},
g AS (SELECT dataset_type, {_CELL}, min_ma, max_ma FROM c
      WHERE has_valid_coords AND min_ma IS NOT NULL AND max_ma IS NOT NULL)
SELECT a.cell_lat, a.cell_lng, count(*)::BIGINT AS n_pairs
FROM g a JOIN g b ON a.cell_lat = b.cell_lat AND a.cell_lng = b.cell_lng
WHERE a.dataset_type = 'Dinosauria' AND b.dataset_type = 'Plantae'
  AND ((a.min_ma < b.max_ma AND b.min_ma < a.max_ma) OR (a.min_ma = b.min_ma AND a.max_ma = b.max_ma))
GROUP BY 1, 2"""

SHARED_SITES_SQL = f"""WITH {_C},
f AS (SELECT 'formation' AS site_kind, formation AS site, count(*) FILTER (WHERE dataset_type = 'Dinosauria') AS d,
             count(*) FILTER (WHERE dataset_type = 'Plantae') AS p FROM c WHERE formation {_KNOWN} GROUP BY 2
      UNION ALL
      SELECT 'collection', collection_no::VARCHAR, count(*) FILTER (WHERE dataset_type = 'Dinosauria'),
             count(*) FILTER (WHERE dataset_type = 'Plantae') FROM c WHERE collection_no IS NOT NULL GROUP BY 2)
SELECT site_kind, site, d::BIGINT AS n_dinosauria, p::BIGINT AS n_plantae FROM f WHERE d > 0 AND p > 0"""

TAXON_GEOGRAPHIC_RANGE_SQL = f"""WITH {_C}
SELECT dataset_type, accepted_name, count(*)::BIGINT AS n_occurrences, count(DISTINCT cc)::BIGINT AS n_countries,
       count(DISTINCT CASE WHEN has_valid_coords THEN (floor(lat / 5), floor(lng / 5)) END)::BIGINT AS n_cells,
       max(CASE WHEN has_valid_coords THEN lat END) - min(CASE WHEN has_valid_coords THEN lat END) AS lat_span
FROM c WHERE accepted_rank = 'species' GROUP BY 1, 2"""

PEAK_BIODIVERSITY_SQL = f"""WITH {_C},
per AS (SELECT * FROM (VALUES ('Triassic'), ('Jurassic'), ('Cretaceous')) v(period_group)),
n AS (SELECT period_group, count(DISTINCT (dataset_type, genus)) AS n FROM c WHERE genus {_KNOWN} GROUP BY 1),
f AS (SELECT period_group, coalesce(n, 0) AS n_taxa FROM per LEFT JOIN n USING (period_group))
SELECT period_group, n_taxa::BIGINT AS n_taxa, rank() OVER (ORDER BY n_taxa DESC)::BIGINT AS rank FROM f"""

DIVERSITY_BY_CELL_PERIOD_SQL = f"""WITH {_C}
SELECT dataset_type, period_group, {_CELL}, count(*)::BIGINT AS n_occurrences,
       count(DISTINCT CASE WHEN genus {_KNOWN} THEN genus END)::BIGINT AS n_genera
FROM c WHERE has_valid_coords GROUP BY 1, 2, 3, 4"""

COPRESENCE_BY_COUNTRY_SQL = f"""WITH {_C},
n AS (SELECT cc, period_group, count(*) FILTER (WHERE dataset_type = 'Dinosauria') AS d,
             count(*) FILTER (WHERE dataset_type = 'Plantae') AS p,
             count(DISTINCT CASE WHEN dataset_type = 'Dinosauria' AND genus {_KNOWN} THEN genus END) AS gd,
             count(DISTINCT CASE WHEN dataset_type = 'Plantae' AND genus {_KNOWN} THEN genus END) AS gp
      FROM c GROUP BY 1, 2)
SELECT cc, period_group, d::BIGINT AS n_dinosauria, p::BIGINT AS n_plantae, gd::BIGINT AS genera_dinosauria,
       gp::BIGINT AS genera_plantae FROM n WHERE d > 0 AND p > 0"""


GENUS_STRATIGRAPHIC_RANGE_SQL = f"""WITH {_C}
SELECT dataset_type, genus, max(max_ma) AS first_appearance_ma, min(min_ma) AS last_appearance_ma,
       max(max_ma) - min(min_ma) AS range_ma, count(*)::BIGINT AS n_occurrences,
       count(DISTINCT collection_no)::BIGINT AS n_collections
FROM c WHERE genus {_KNOWN} GROUP BY 1, 2"""

RANGE_THROUGH_DIVERSITY_SQL = f"""WITH {_C},
r AS (SELECT dataset_type, genus, min(min_ma) AS lo, max(max_ma) AS hi FROM c WHERE genus {_KNOWN} GROUP BY 1, 2),
b AS (SELECT * FROM (VALUES ('Dinosauria'), ('Plantae')) d(dataset_type), (SELECT range AS bin_start FROM range(66, 247, 5))),
n AS (SELECT b.dataset_type, b.bin_start, count(r.genus) AS n FROM b LEFT JOIN r
        ON r.dataset_type = b.dataset_type AND r.lo <= b.bin_start + 5 AND r.hi > b.bin_start GROUP BY 1, 2)
SELECT dataset_type, bin_start::BIGINT AS bin_start, n::BIGINT AS n_genera FROM n"""


COPRESENCE_AGE_OVERLAP_BY_PERIOD_SQL = f"""WITH {_C},
g AS (SELECT dataset_type, period_group, {_CELL}, min_ma, max_ma FROM c
      WHERE has_valid_coords AND min_ma IS NOT NULL AND max_ma IS NOT NULL)
SELECT a.cell_lat, a.cell_lng, b.period_group, count(*)::BIGINT AS n_pairs
FROM g a JOIN g b ON a.cell_lat = b.cell_lat AND a.cell_lng = b.cell_lng
WHERE a.dataset_type = 'Dinosauria' AND b.dataset_type = 'Plantae'
  AND ((a.min_ma < b.max_ma AND b.min_ma < a.max_ma) OR (a.min_ma = b.min_ma AND a.max_ma = b.max_ma))
GROUP BY 1, 2, 3"""
