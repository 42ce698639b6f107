"""A Parquet layout of the fact table that makes lookups by any single key cheap.

Rows are stored by dataset and along a space-filling curve over the four keys: near rows have near
keys of every kind, so the least and greatest key of a row group rule it out for most lookups.
Dictionaries, or Bloom filters where a key has too many values for one, rule out most of the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOOKUP_KEYS = ["time_key", "location_key", "taxon_key", "collection_no"]
#: Each key's range is cut into 2 to this power parts of about equally many rows.
CURVE_BITS = 4
GROUP_ROWS = 250_000


def curve_position(rows: DataFrame, keys: list[str], bits: int = CURVE_BITS) -> Column:
    """The place of a row on the curve: the parts that its keys lie in, with their bits interleaved.

    The limits of the parts come from one pass over `rows`; there are a few dozen whatever their number.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    limits = rows.agg(*[F.percentile_approx(k, shares).alias(k) for k in keys]).first()
    place = F.lit(0)
    for j, key in enumerate(keys):
        part = F.lit(0)
        for limit in limits[key] or []:
            part = part + F.coalesce(F.col(key) > limit, F.lit(False)).cast("int")
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(part, bit).bitwiseAND(F.lit(1)), bit * len(keys) + j)
    return place


def write_for_lookups(fact: DataFrame, path: str, group_rows: int = GROUP_ROWS) -> None:
    """Writes the fact table to a new folder, all columns unchanged, in row groups of `group_rows` rows."""
    order = ["dataset_type", "_place", *LOOKUP_KEYS]
    placed = fact.withColumn("_place", curve_position(fact, LOOKUP_KEYS))
    writer = (placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_place").write.mode("errorifexists")
              .option("parquet.block.row.count.limit", group_rows).option("parquet.page.row.count.limit", max(1, group_rows // 25)))
    for key in LOOKUP_KEYS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true").option(f"parquet.bloom.filter.expected.ndv#{key}", group_rows)
    writer.parquet(path)
