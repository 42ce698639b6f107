"""Declared schemas, domains and column limits of the occurrence data and its star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The 38 columns of a raw occurrence download, in download order, with their declared types.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("occurrence_no", T.LongType()),
    ("record_type", T.StringType()),
    ("reid_no", T.LongType()),
    ("flags", T.StringType()),
    ("collection_no", T.LongType()),
    ("identified_name", T.StringType()),
    ("identified_rank", T.StringType()),
    ("identified_no", T.LongType()),
    ("difference", T.StringType()),
    ("accepted_name", T.StringType()),
    ("accepted_rank", T.StringType()),
    ("accepted_no", T.LongType()),
    ("early_interval", T.StringType()),
    ("late_interval", T.StringType()),
    ("max_ma", T.DoubleType()),
    ("min_ma", T.DoubleType()),
    ("reference_no", T.LongType()),
    ("ref_pubyr", T.LongType()),
    ("lng", T.DoubleType()),
    ("lat", T.DoubleType()),
    ("paleolng", T.DoubleType()),
    ("paleolat", T.DoubleType()),
    ("cc", T.StringType()),
    ("state", T.StringType()),
    ("county", T.StringType()),
    ("latlng_basis", T.StringType()),
    ("geogscale", T.StringType()),
    ("geogcomments", T.StringType()),
    ("formation", T.StringType()),
    ("geological_group", T.StringType()),
    ("member", T.StringType()),
    ("stratscale", T.StringType()),
    ("phylum", T.StringType()),
    ("class", T.StringType()),
    ("order", T.StringType()),
    ("family", T.StringType()),
    ("genus", T.StringType()),
    ("modified", T.TimestampType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_COLUMN_NAMES = [n for n, _ in RAW_COLUMNS]

# Labels of the two downloads: the raw-layer name and the clean-layer dataset_type.
DINOS, PLANTS = "dinos", "plants"
DINOSAURIA, PLANTAE = "Dinosauria", "Plantae"
DATASET_TYPES = [DINOSAURIA, PLANTAE]
DATASET_TYPE_OF = {DINOS: DINOSAURIA, PLANTS: PLANTAE}

# The 23 clean columns, in output order.
CLEAN_COLUMNS: list[tuple[str, T.DataType]] = [
    ("occurrence_no", T.LongType()),
    ("collection_no", T.LongType()),
    ("accepted_name", T.StringType()),
    ("accepted_rank", T.StringType()),
    ("early_interval", T.StringType()),
    ("late_interval", T.StringType()),
    ("max_ma", T.DoubleType()),
    ("min_ma", T.DoubleType()),
    ("lat", T.DoubleType()),
    ("lng", T.DoubleType()),
    ("cc", T.StringType()),
    ("state", T.StringType()),
    ("formation", T.StringType()),
    ("geological_group", T.StringType()),
    ("phylum", T.StringType()),
    ("class", T.StringType()),
    ("taxon_order", T.StringType()),
    ("family", T.StringType()),
    ("genus", T.StringType()),
    ("mid_ma", T.DoubleType()),
    ("period_group", T.StringType()),
    ("has_valid_coords", T.BooleanType()),
    ("dataset_type", T.StringType()),
]
CLEAN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CLEAN_COLUMNS])
CLEAN_COLUMN_NAMES = [n for n, _ in CLEAN_COLUMNS]

# Columns whose nulls become the fill label during cleaning.
FILL_COLUMNS = [
    "state", "formation", "geological_group", "late_interval",
    "phylum", "class", "order", "family", "genus",
]
UNKNOWN = "Unknown"

# Geological periods of the Mesozoic, oldest first, with the lower bound of max_ma (Ma) that
# places an occurrence in the period; anything younger, or without an age, is Cretaceous.
PERIODS = ["Triassic", "Jurassic", "Cretaceous"]
TRIASSIC_FROM_MA = 201.3
JURASSIC_FROM_MA = 145.0

# Dinosaur rows are kept when max_ma lies in this closed range (Ma).
DINO_AGE_RANGE = (66.0, 252.0)
EXCLUDED_DINO_CLASS = "Aves"

# A whole-value source placeholder such as NO_ORDER_SPECIFIED.
PLACEHOLDER_PATTERN = r"(?s)\ANO_.*_SPECIFIED\z"

TAXONOMY_COLUMNS = ["phylum", "class", "order", "family", "genus"]

# ---------------------------------------------------------------------------------------------
# Star schema
# ---------------------------------------------------------------------------------------------

STAR_TABLES: dict[str, list[tuple[str, T.DataType]]] = {
    "fact_occurrence": [
        ("occurrence_no", T.LongType()),
        ("collection_no", T.LongType()),
        ("taxon_key", T.LongType()),
        ("location_key", T.LongType()),
        ("time_key", T.LongType()),
        ("dataset_type", T.StringType()),
        ("max_ma", T.DoubleType()),
        ("min_ma", T.DoubleType()),
        ("mid_ma", T.DoubleType()),
    ],
    "dim_taxon": [
        ("taxon_key", T.LongType()),
        ("accepted_name", T.StringType()),
        ("accepted_rank", T.StringType()),
        ("phylum", T.StringType()),
        ("class", T.StringType()),
        ("taxon_order", T.StringType()),
        ("family", T.StringType()),
        ("genus", T.StringType()),
        ("dataset_type", T.StringType()),
    ],
    "dim_location": [
        ("location_key", T.LongType()),
        ("lat", T.DoubleType()),
        ("lng", T.DoubleType()),
        ("cc", T.StringType()),
        ("state", T.StringType()),
        ("has_valid_coords", T.BooleanType()),
    ],
    "dim_time": [
        ("time_key", T.LongType()),
        ("early_interval", T.StringType()),
        ("late_interval", T.StringType()),
        ("period_group", T.StringType()),
    ],
    "dim_collection": [
        ("collection_no", T.LongType()),
        ("formation", T.StringType()),
        ("geological_group", T.StringType()),
    ],
}

# Load order: dimensions before the fact that references them.
STAR_LOAD_ORDER = ["dim_collection", "dim_taxon", "dim_location", "dim_time", "fact_occurrence"]
# Order of tables in reports about a loaded warehouse.
STAR_REPORT_ORDER = ["fact_occurrence", "dim_taxon", "dim_location", "dim_time", "dim_collection"]

PRIMARY_KEYS = {
    "fact_occurrence": "occurrence_no",
    "dim_taxon": "taxon_key",
    "dim_location": "location_key",
    "dim_time": "time_key",
    "dim_collection": "collection_no",
}

# Fact column -> (dimension table, dimension key column).
FOREIGN_KEYS = {
    "collection_no": ("dim_collection", "collection_no"),
    "taxon_key": ("dim_taxon", "taxon_key"),
    "location_key": ("dim_location", "location_key"),
    "time_key": ("dim_time", "time_key"),
}

# Columns that may hold nulls; every other star column is required.
NULLABLE_COLUMNS = {"dim_location": {"lat", "lng", "cc"}}

# Allowed values of the enumerated columns, per table.
DOMAINS = {
    "fact_occurrence": {"dataset_type": DATASET_TYPES},
    "dim_taxon": {"dataset_type": DATASET_TYPES},
    "dim_time": {"period_group": PERIODS},
}

# Declared text widths in characters (VARCHAR(n)) of the relational targets.
TEXT_WIDTHS = {
    "dim_taxon": {
        "accepted_name": 255, "accepted_rank": 50, "phylum": 100, "class": 100,
        "taxon_order": 100, "family": 100, "genus": 100,
    },
    "dim_location": {"cc": 10, "state": 150},
    "dim_time": {"early_interval": 100, "late_interval": 100},
    "dim_collection": {"formation": 150, "geological_group": 150},
}

# Declared numeric precisions: (precision, scale) of NUMERIC(p, s).
AGE_PRECISION = (7, 2)
COORD_PRECISION = (9, 6)
NUMERIC_WIDTHS = {
    "fact_occurrence": {"max_ma": AGE_PRECISION, "min_ma": AGE_PRECISION, "mid_ma": AGE_PRECISION},
    "dim_location": {"lat": COORD_PRECISION, "lng": COORD_PRECISION},
}

# Defaults a relational target applies to an omitted column.
COLUMN_DEFAULTS = {
    "dim_taxon": {c: UNKNOWN for c in ["phylum", "class", "taxon_order", "family", "genus"]},
    "dim_location": {"state": UNKNOWN, "has_valid_coords": False},
    "dim_time": {"late_interval": UNKNOWN},
    "dim_collection": {"formation": UNKNOWN, "geological_group": UNKNOWN},
}


def star_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in STAR_TABLES[table]])


def star_columns(table: str) -> list[str]:
    return [n for n, _ in STAR_TABLES[table]]
