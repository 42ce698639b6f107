"""Values that are easy to get nearly right: instants, placeholders and empty downloads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paleoframe import schemas as S
from paleoframe.functions import is_placeholder
from paleoframe.operators import profile as P
from paleoframe.sources.csv import read_csv, write_csv

from .rows import raw_df


@pytest.fixture()
def clocks_go_back(spark):
    """Two instants an hour apart that New York clocks show as the same time."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    rows = raw_df(spark, [{}, {}]).withColumn("modified", F.timestamp_seconds(1_699_162_200 + 3600 * F.col("occurrence_no")))
    yield rows.withColumn("dataset", F.lit(S.DINOS))
    spark.conf.set("spark.sql.session.timeZone", before)


def test_instants_survive_csv(spark, clocks_go_back, scratch_dir):
    write_csv(clocks_go_back.drop("dataset"), f"{scratch_dir}/csv")
    seconds = F.unix_seconds("modified")
    want = sorted(r[0] for r in clocks_go_back.select(seconds).collect())
    assert sorted(r[0] for r in read_csv(spark, f"{scratch_dir}/csv").select(seconds).collect()) == want


def test_profile_tells_instants_apart(clocks_go_back):
    row = P.profile_columns(clocks_go_back).where("dataset = 'dinos' and column_name = 'modified'").first()
    assert row.distinct_values == 2


def test_only_whole_values_are_placeholders(spark):
    values = ["NO_ORDER_SPECIFIED", "NO_ORDER_SPECIFIED\n", "xNO_ORDER_SPECIFIED", "NO_A\nB_SPECIFIED", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(is_placeholder("v")).collect()
    assert [r[0] for r in rows] == [True, False, False, True, None]


def test_empty_downloads_have_rows(spark):
    raw = raw_df(spark, [{"genus": "G"}]).withColumn("dataset", F.lit(S.DINOS))
    empty = "dataset = 'plants'"
    profile = P.profile_columns(raw).where(empty).collect()
    assert len(profile) == len(S.RAW_COLUMN_NAMES) and all(r.n_rows == r.distinct_values == 0 and r.null_pct is None for r in profile)
    assert P.effective_missing(raw).where(empty).count() == len(S.TAXONOMY_COLUMNS)
    assert {r.n_both_null for r in P.co_missingness(raw).where(empty).collect()} == {0}
