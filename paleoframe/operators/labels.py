"""Finds spellings of one label that a curated label map should bring together."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paleoframe.functions import trim_whitespace
from paleoframe.operators.common import materialize, unpivot

VARIANT_COLUMNS = ["cc", "state", "formation", "phylum", "class", "order", "family", "genus"]

@lru_cache(maxsize=1)
def _accented() -> tuple[str, str]:
    """All characters that are one letter with accents, and those letters, in the same order."""
    pairs = [("ø", "o"), ("đ", "d"), ("ł", "l"), ("Ø", "O"), ("Đ", "D"), ("Ł", "L")]  # strokes are no accents to Unicode
    for c in map(chr, range(128, sys.maxunicode)):
        if unicodedata.decomposition(c)[:1] not in ("", "<"):
            letters = [x for x in unicodedata.normalize("NFD", c) if not unicodedata.category(x).startswith("M")]
            if len(letters) == 1:
                pairs.append((c, dict(pairs[:6]).get(letters[0], letters[0])))
    return "".join(c for c, _ in pairs), "".join(letter for _, letter in pairs)


def plain_spelling(label: str) -> Column:
    """A label without case, accents and surplus white space."""
    letters = F.lower(F.regexp_replace(F.translate(F.col(label), *_accented()), r"\p{M}+", ""))
    return F.trim(F.regexp_replace(letters, r"[\s\x1c-\x1f\x85\p{Z}]+", " "))


def label_variants(raw: DataFrame, columns: list[str] = VARIANT_COLUMNS) -> DataFrame:
    """Labels that have variants in their column, and the most frequent spelling of each group.

    Labels are counted first, so only distinct ones are compared.
    """
    counts = (unpivot(raw, [], columns, "column_name", "label").where("label is not null")
              .groupBy("column_name", "label").agg(F.count("*").alias("n_rows")))
    group = Window.partitionBy("column_name", "_plain")
    return (counts.withColumn("_plain", plain_spelling("label")).where("_plain <> ''")
            .withColumns({"_n": F.count("*").over(group), "_best": F.min(F.struct(-F.col("n_rows"), F.col("label").alias("label"))).over(group)})
            .where("_n > 1").select("column_name", "label", "n_rows", trim_whitespace("_best.label").alias("suggested_label")))


LABEL_VARIANTS_SQL = f"""WITH r AS (SELECT * FROM dino_occurrences UNION ALL SELECT * FROM plant_occurrences),
u AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, " + f'"{c}" AS label FROM r' for c in VARIANT_COLUMNS)}),
n AS (SELECT column_name, label, count(*) AS n_rows,
             translate(strip_accents(lower(trim(regexp_replace(label, '\\s+', ' ', 'g')))), 'øđł', 'odl') AS plain
      FROM u WHERE label IS NOT NULL GROUP BY ALL)
SELECT column_name, label, n_rows,
       trim(first_value(label) OVER (PARTITION BY column_name, plain ORDER BY n_rows DESC, label), E' \\t\\n\\r') AS suggested_label
FROM n WHERE plain <> '' QUALIFY count(*) OVER (PARTITION BY column_name, plain) > 1"""


MISSPELLED_COLUMNS = ["state", "formation", "phylum", "class", "order", "family", "genus", "accepted_name"]


def misspelled_labels(raw: DataFrame, columns: list[str] = MISSPELLED_COLUMNS) -> DataFrame:
    """Labels one character away from a more frequent one of their column, with the most frequent of these.

    Labels that are variants of one another count together, under their most frequent spelling. Each is
    filed under itself and under what is left without each of its characters. Labels with a character more
    or less then meet under the shorter one, and labels with one other character under the same rest with
    the same gap. Each place gives only its most frequent label on, so no pairs are formed.
    """
    counts = (unpivot(raw, [], columns, "column_name", "stored").where("stored is not null")
              .groupBy("column_name", "stored").agg(F.count("*").alias("n")).withColumn("plain", plain_spelling("stored")).where("plain <> ''"))
    groups = counts.groupBy("column_name", "plain").agg(F.sum("n").alias("n_rows"), F.min(F.struct(-F.col("n"), "stored")).alias("best"))
    groups = materialize(groups.select("column_name", "plain", "n_rows", trim_whitespace("best.stored").alias("label")))

    gaps = F.expr("transform(sequence(1, length(plain)), i -> struct(i AS gap, md5(concat(substring(plain, 1, i - 1), substring(plain, i + 1))) AS rest))")
    rank = F.struct((-F.col("n_rows")).alias("down"), "plain", "label").alias("own")
    shorter = groups.select("column_name", rank, F.lit(0).alias("gap"), F.md5("plain").alias("rest"), F.lit("whole").alias("part"))
    cut = groups.select("column_name", rank, F.explode(gaps).alias("g"))
    same = cut.select("column_name", "own", "g.gap", "g.rest", F.lit("other").alias("part"))
    longer = cut.select("column_name", "own", F.lit(0).alias("gap"), "g.rest", F.lit("cut").alias("part"))
    place = Window.partitionBy("column_name", "gap", "rest")
    # A whole label meets those cut to it; labels with another character meet each other.
    other = {"whole": "cut", "cut": "whole", "other": "other"}
    best = {part: F.min(F.when(F.col("part") == part, F.col("own"))).over(place) for part in other}
    near = F.coalesce(*[F.when(F.col("part") == part, best[to]) for part, to in other.items()])
    found = shorter.union(same).union(longer).withColumn("near", near).where("near.down < own.down")
    return (found.groupBy("column_name", "own").agg(F.min("near").alias("near")).select(
        "column_name", F.col("own.label").alias("label"), (-F.col("own.down")).alias("n_rows"),
        F.col("near.label").alias("suggested_label"), (-F.col("near.down")).alias("suggested_rows")))
