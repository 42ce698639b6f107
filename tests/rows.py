"""Helpers to build small raw tables in tests."""

from __future__ import annotations

from paleoframe import schemas as S


def raw_df(spark, rows: list[dict]):
    """A raw download from partial rows; unspecified columns are null. Defaults keep a row
    through cleaning: an id, a collection, a name and rank, an interval, ages and a country."""
    base = {"occurrence_no": 1, "collection_no": 1, "accepted_name": "Taxon", "accepted_rank": "genus",
            "early_interval": "Stage", "max_ma": 150.0, "min_ma": 140.0, "cc": "US"}
    full = []
    for i, r in enumerate(rows):
        d = dict(base, occurrence_no=i + 1)
        d.update(r)
        full.append(tuple(d.get(n) for n in S.RAW_COLUMN_NAMES))
    return spark.createDataFrame(full, S.RAW_SCHEMA)
