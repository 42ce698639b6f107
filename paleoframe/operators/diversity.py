"""Diversity measures that a plain count of names cannot give: how fast genera come and go, what one
place's loss would cost, and how rich periods are at equal sample size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paleoframe import schemas as S
from paleoframe.functions import is_known, safe_share
from paleoframe.operators.clean import CLEAN_OCCURRENCES_SQL
from paleoframe.operators.common import materialize
from paleoframe.operators.reports import CELL_DEGREES, timeline_domain, with_cell


def genus_turnover(clean: DataFrame, start: int = 66, last: int = 246, width: int = 5) -> DataFrame:
    """Per dataset and bin (e, e + width], how many known genera pass through, end, begin or do both.

    A genus lives from the oldest to the youngest age of its rows. The rates are per-capita rates per
    million years: of the genera that were there before (or stay after), the share that ends (or
    began) in the bin. They are null where no genus passes through. Genera without ages are left out.
    """
    lives = (clean.where(is_known("genus")).groupBy("dataset_type", "genus")
             .agg(F.max(F.greatest("max_ma", "min_ma")).alias("first"), F.min(F.least("max_ma", "min_ma")).alias("last"))
             .where(F.col("first").isNotNull()))
    bins = timeline_domain(clean, start, last, width)
    reached = F.filter(F.sequence(F.lit(start), F.lit(last), F.lit(width)),
                       lambda b: (b < F.col("first")) & (b + width >= F.col("last")))
    low, high = F.col("bin_start"), F.col("bin_start") + width
    older, younger = F.col("first") > high, F.col("last") <= low
    begins, ends = (F.col("first") > low) & ~older, (F.col("last") <= high) & ~younger
    counts = lives.withColumn("bin_start", F.explode(reached)).groupBy("dataset_type", "bin_start").agg(
        F.count_if(older & younger).alias("n_through"), F.count_if(older & ends).alias("n_last"),
        F.count_if(begins & younger).alias("n_first"), F.count_if(begins & ends).alias("n_only"))
    every = bins.select(F.explode(F.array(*[F.lit(d) for d in S.DATASET_TYPES])).alias("dataset_type"), "bin_start")
    names = ["n_through", "n_last", "n_first", "n_only"]
    full = every.join(counts, ["dataset_type", "bin_start"], "left").select(
        "dataset_type", "bin_start", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names])

    def rate(changed: str) -> Column:
        return F.log(safe_share(F.col("n_through") + F.col(changed), "n_through")) / width

    return full.withColumns({"extinction_rate": rate("n_last"), "origination_rate": rate("n_first")})


def local_extinction_loss(clean: DataFrame, degrees: float = CELL_DEGREES) -> DataFrame:
    """Per dataset, period and map cell, its species and those found nowhere else at that time."""
    species = with_cell(clean.where((F.col("accepted_rank") == "species") & ~F.isnan("lat") & ~F.isnan("lng")), degrees)
    # A species has at most as many cells as the map.
    places = species.groupBy("dataset_type", "period_group", "accepted_name").agg(
        F.collect_set(F.struct("cell_lat", "cell_lng")).alias("cells"))
    per = places.select("dataset_type", "period_group", (F.size("cells") == 1).alias("only_here"), F.explode("cells").alias("cell"))
    return (per.groupBy("dataset_type", "period_group", "cell.cell_lat", "cell.cell_lng")
            .agg(F.count("*").alias("n_species"), F.count_if("only_here").alias("n_lost"))
            .withColumn("lost_share", safe_share("n_lost", "n_species")))


def genus_cooccurrence(clean: DataFrame, degrees: float = CELL_DEGREES, parts: int = 32) -> DataFrame:
    """Known dinosaur and plant genera that share a site, and how much more often than by chance.

    A site is one map cell in one period. `lift` is the number of shared sites over the number to expect
    if both genera were spread over all sites at random. Pairs are formed once per site, from distinct
    genera. The dinosaur genera of a site are dealt into `parts`, so that a rich site is shared by tasks.
    """
    site = ["period_group", "cell_lat", "cell_lng"]
    found = materialize(with_cell(clean.where(is_known("genus") & ~F.isnan("lat") & ~F.isnan("lng")), degrees)
                        .select("dataset_type", "genus", *site).distinct())
    n_sites = found.select(*site).distinct().count()

    def genera(dataset: str, name: str) -> tuple[DataFrame, DataFrame]:
        own = found.where(F.col("dataset_type") == dataset).select(F.col("genus").alias(f"{name}_genus"), *site)
        return own, own.groupBy(f"{name}_genus").agg(F.count("*").alias(f"{name}_sites"))

    (dinos, dino_sites), (plants, plant_sites) = genera(S.DINOSAURIA, "dino"), genera(S.PLANTAE, "plant")
    dealt = dinos.withColumn("part", F.pmod(F.xxhash64("dino_genus"), F.lit(parts)).cast("int"))
    everywhere = plants.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # Table sizes are estimated without the copies, which are too many to be broadcast.
    shared = dealt.join(everywhere.hint("merge"), [*site, "part"]).groupBy("dino_genus", "plant_genus").agg(F.count("*").alias("n_sites"))
    return shared.join(dino_sites, "dino_genus").join(plant_sites, "plant_genus").select(
        "dino_genus", "plant_genus", "n_sites", "dino_sites", "plant_sites",
        (F.col("n_sites") * F.lit(float(n_sites)) / (F.col("dino_sites") * F.col("plant_sites"))).alias("lift"))


#: Factorials are approximated from this number on; smaller ones are reached by division.
_SHIFT = 10


def _chance_missed(total: Column, own: Column, drawn: Column) -> Column:
    """The chance that `drawn` of `total` rows, without replacement, hold none of `own` rows.

    That is C(total - own, drawn) / C(total, drawn), by Stirling's series. Terms of equal size are
    taken together, so that large totals lose no digits.
    """
    rest = total - drawn
    a, n = rest + _SHIFT, total + _SHIFT

    def correction(x: Column) -> Column:
        return 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)

    log = (own * F.log1p(-drawn / n) - (a - own + 0.5) * F.log1p(-own / a) + (n - own + 0.5) * F.log1p(-own / n)
           + correction(a) - correction(a - own) - correction(n) + correction(n - own))
    small = F.lit(1.0)
    for j in range(1, _SHIFT + 1):
        small = small * ((rest - own + j) / (rest + j)) * ((total + j) / (total - own + j))
    return F.when(rest < own, 0.0).otherwise(F.exp(log) * small)


def rarefied_genus_diversity(clean: DataFrame) -> DataFrame:
    """Known genera per dataset and period, and how many to expect in a sample of the size of the
    dataset's smallest period."""
    keys = ["dataset_type", "period_group"]
    genera = clean.where(is_known("genus")).groupBy(*keys, "genus").agg(F.count("*").alias("k"))
    periods = genera.groupBy(*keys).agg(F.sum("k").alias("n_rows"), F.count("*").alias("n_genera"))
    # Three periods per dataset.
    periods = periods.withColumn("sample_size", F.min("n_rows").over(Window.partitionBy("dataset_type")))
    found = 1 - _chance_missed(*[F.col(c).cast("double") for c in ("n_rows", "k", "sample_size")])
    return genera.join(periods, keys).groupBy(*keys, "n_rows", "sample_size", "n_genera").agg(F.sum(found).alias("expected_genera"))


# ---------------------------------------------------------------------------------------------
# Equivalent DuckDB SQL for the reports above, over the raw tables registered by name.
# ---------------------------------------------------------------------------------------------


def peak_biodiversity_certainty(clean: DataFrame, resamples: int = 1000) -> DataFrame:
    """How sure the ranking of periods by known (dataset, genus) pairs is, by drawing the rows anew.

    A resample draws as many rows as there are, with replacement, so it misses a pair with m of N rows
    with probability (1 - m/N)^N. Rows are therefore counted per pair first, and one repeatable random
    number per pair and resample decides whether it is there. Pairs are drawn independently, which
    differs from drawing rows by less than the chance of the resamples themselves. Gives each period's
    number of pairs, the 2.5 % and 97.5 % quantiles over the resamples, and its share of each rank.
    """
    spark, rows = clean.sparkSession, clean.count()
    pairs = clean.where(is_known("genus")).groupBy("period_group", "dataset_type", "genus").agg(F.count("*").alias("m"))
    pairs = materialize(pairs.withColumn("missed", F.pow(1 - F.col("m") / F.lit(max(1, rows)), F.lit(rows))))
    # Pairs that next to no resample misses need no random numbers.
    rare = F.col("missed") > 1e-9
    base = pairs.groupBy("period_group").agg(F.count("*").alias("n_taxa"), F.count_if(~rare).alias("sure"))
    drawn = pairs.where(rare).withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
    chance = F.pmod(F.xxhash64("period_group", "dataset_type", "genus", "resample"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    there = drawn.where(chance >= F.col("missed")).groupBy("period_group", "resample").agg(F.count("*").alias("found"))

    periods = F.explode(F.array(*[F.lit(p) for p in S.PERIODS])).alias("period_group")
    runs = (spark.range(1, resamples + 1).select(F.col("id").cast("int").alias("resample"), periods)
            .join(base, "period_group", "left").join(there, ["period_group", "resample"], "left")
            .withColumn("n", F.coalesce("sure", F.lit(0)) + F.coalesce("found", F.lit(0))))
    ranked = runs.withColumn("rank", F.rank().over(Window.partitionBy("resample").orderBy(F.desc("n"))))
    return ranked.groupBy("period_group").agg(
        F.coalesce(F.max("n_taxa"), F.lit(0)).alias("n_taxa"), F.percentile("n", F.lit(0.025)).alias("low_taxa"),
        F.percentile("n", F.lit(0.975)).alias("high_taxa"),
        *[(F.count_if(F.col("rank") == r) / F.lit(float(resamples))).alias(f"rank{r}_share") for r in (1, 2, 3)])


GENUS_TURNOVER_SQL = f"""WITH c AS ({CLEAN_OCCURRENCES_SQL}),
g AS (SELECT dataset_type AS d, genus, max(greatest(max_ma, min_ma)) AS f, min(least(max_ma, min_ma)) AS l
      FROM c WHERE genus <> 'Unknown' GROUP BY 1, 2),
b AS (SELECT * FROM (VALUES ('Dinosauria'), ('Plantae')) d(dataset_type), (SELECT range AS e FROM range(66, 247, 5))),
n AS (SELECT dataset_type, e AS bin_start, count(*) FILTER (f > e + 5 AND l <= e) AS n_through,
             count(*) FILTER (f > e + 5 AND l > e AND l <= e + 5) AS n_last,
             count(*) FILTER (f > e AND f <= e + 5 AND l <= e) AS n_first,
             count(*) FILTER (f > e AND f <= e + 5 AND l > e AND l <= e + 5) AS n_only
      FROM b LEFT JOIN g ON d = dataset_type GROUP BY 1, 2)
SELECT *, CASE WHEN n_through > 0 THEN ln((n_through + n_last) / n_through) / 5 END AS extinction_rate,
       CASE WHEN n_through > 0 THEN ln((n_through + n_first) / n_through) / 5 END AS origination_rate FROM n"""

LOCAL_EXTINCTION_LOSS_SQL = f"""WITH c AS ({CLEAN_OCCURRENCES_SQL}),
s AS (SELECT DISTINCT dataset_type, period_group, accepted_name, floor(lat / 5)::BIGINT AS cell_lat, floor(lng / 5)::BIGINT AS cell_lng
      FROM c WHERE accepted_rank = 'species' AND has_valid_coords AND NOT isnan(lat) AND NOT isnan(lng)),
w AS (SELECT *, count(*) OVER (PARTITION BY dataset_type, period_group, accepted_name) AS cells FROM s)
SELECT dataset_type, period_group, cell_lat, cell_lng, count(*) AS n_species, count(*) FILTER (cells = 1) AS n_lost,
       count(*) FILTER (cells = 1) / count(*) AS lost_share FROM w GROUP BY 1, 2, 3, 4"""

RAREFIED_GENUS_DIVERSITY_SQL = f"""WITH c AS ({CLEAN_OCCURRENCES_SQL}),
g AS (SELECT dataset_type, period_group, genus, count(*) AS k FROM c WHERE genus <> 'Unknown' GROUP BY 1, 2, 3),
p AS (SELECT dataset_type, period_group, sum(k)::BIGINT AS n, count(*) AS n_genera FROM g GROUP BY 1, 2),
q AS (SELECT *, min(n) OVER (PARTITION BY dataset_type) AS m FROM p)
SELECT dataset_type, period_group, n AS n_rows, m AS sample_size, n_genera,
       sum(CASE WHEN n - k < m THEN 1 ELSE 1 - exp(lgamma(n - k + 1) + lgamma(n - m + 1) - lgamma(n - k - m + 1) - lgamma(n + 1)) END)
       AS expected_genera
FROM g JOIN q USING (dataset_type, period_group) GROUP BY ALL"""

GENUS_COOCCURRENCE_SQL = f"""WITH c AS ({CLEAN_OCCURRENCES_SQL}),
s AS (SELECT DISTINCT dataset_type AS d, genus AS g, (period_group, floor(lat / 5), floor(lng / 5)) AS site
      FROM c WHERE genus <> 'Unknown' AND has_valid_coords AND NOT isnan(lat) AND NOT isnan(lng)),
t AS (SELECT count(DISTINCT site) AS total FROM s),
n AS (SELECT *, count(*) OVER (PARTITION BY d, g) AS sites FROM s, t)
SELECT a.g AS dino_genus, b.g AS plant_genus, count(*) AS n_sites, a.sites AS dino_sites, b.sites AS plant_sites,
       count(*) * max(a.total)::DOUBLE / (max(a.sites) * max(b.sites)) AS lift
FROM n a JOIN n b ON a.site = b.site AND a.d = 'Dinosauria' AND b.d = 'Plantae' GROUP BY ALL"""
