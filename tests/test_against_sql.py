"""Each job against its equivalent SQL run by DuckDB over the same tables (small and odd data)."""

from __future__ import annotations

import pytest

from paleoframe.operators import clean as C
from paleoframe.operators import dashboard, diversity, labels, merge, repair
from paleoframe.operators import profile as P
from paleoframe.operators import reports as R
from paleoframe.operators import star as ST
from paleoframe.operators import validate as V
from paleoframe.plans import loading, profiling, reporting, warehouse

from .compare import assert_same, duckdb_over

CASES = [
    (reporting.clean_occurrences, C.CLEAN_OCCURRENCES_SQL),
    (profiling.placeholder_to_null, C.PLACEHOLDER_TO_NULL_SQL),
    (profiling.drop_duplicate_rows, C.DROP_DUPLICATE_ROWS_SQL),
    (profiling.normalize_labels, C.NORMALIZE_LABELS_SQL),
    (profiling.table_shape, P.TABLE_SHAPE_SQL),
    (profiling.profile_columns, P.PROFILE_COLUMNS_SQL),
    (profiling.null_report, P.NULL_REPORT_SQL),
    (profiling.effective_missing, P.EFFECTIVE_MISSING_SQL),
    (profiling.missing_by_group, P.MISSING_BY_GROUP_SQL),
    (profiling.missing_vs_baseline, P.MISSING_VS_BASELINE_SQL),
    (profiling.co_missingness, P.CO_MISSINGNESS_SQL),
    (profiling.coordinate_coverage, P.COORDINATE_COVERAGE_SQL),
    (profiling.duplicate_row_count, P.DUPLICATE_ROW_COUNT_SQL),
    (profiling.key_uniqueness, P.KEY_UNIQUENESS_SQL),
    (profiling.compare_columns, P.COMPARE_COLUMNS_SQL),
    (profiling.value_counts, P.VALUE_COUNTS_SQL),
    (profiling.top_k_values, P.TOP_K_VALUES_SQL),
    (profiling.value_counts_with_nulls, P.VALUE_COUNTS_WITH_NULLS_SQL),
    (profiling.category_share, P.CATEGORY_SHARE_SQL),
    (profiling.describe_numeric, P.DESCRIBE_NUMERIC_SQL),
    (profiling.age_histogram, P.AGE_HISTOGRAM_SQL),
    (profiling.cleaning_funnel, P.CLEANING_FUNNEL_SQL),
    (profiling.preview_rows, P.PREVIEW_ROWS_SQL),
    (profiling.rows_missing_country, P.ROWS_MISSING_COUNTRY_SQL),
    (profiling.rows_below_threshold, P.ROWS_BELOW_THRESHOLD_SQL),
    (reporting.occurrences_by_period, R.OCCURRENCES_BY_PERIOD_SQL),
    (reporting.genus_diversity, R.GENUS_DIVERSITY_SQL),
    (reporting.occurrence_timeline, R.OCCURRENCE_TIMELINE_SQL),
    (reporting.diversity_trend, R.DIVERSITY_TREND_SQL),
    (reporting.phylum_composition, R.PHYLUM_COMPOSITION_SQL),
    (reporting.top_countries_per_dataset, R.TOP_COUNTRIES_PER_DATASET_SQL),
    (reporting.map_points, R.MAP_POINTS_SQL),
    (reporting.dashboard_kpis, R.DASHBOARD_KPIS_SQL),
    (reporting.dashboard_slice, R.DASHBOARD_SLICE_SQL),
    (reporting.map_density, R.MAP_DENSITY_SQL),
    (reporting.compare_datasets, R.COMPARE_DATASETS_SQL),
    (reporting.top_taxa, R.TOP_TAXA_SQL),
    (reporting.missing_coords_breakdown, R.MISSING_COORDS_BREAKDOWN_SQL),
    (reporting.copresence_cells, R.COPRESENCE_CELLS_SQL),
    (reporting.copresence_age_overlap, R.COPRESENCE_AGE_OVERLAP_SQL),
    (reporting.shared_sites, R.SHARED_SITES_SQL),
    (reporting.taxon_geographic_range, R.TAXON_GEOGRAPHIC_RANGE_SQL),
    (reporting.peak_biodiversity, R.PEAK_BIODIVERSITY_SQL),
    (reporting.diversity_by_cell_period, R.DIVERSITY_BY_CELL_PERIOD_SQL),
    (reporting.copresence_by_country, R.COPRESENCE_BY_COUNTRY_SQL),
    (reporting.genus_stratigraphic_range, R.GENUS_STRATIGRAPHIC_RANGE_SQL),
    (reporting.range_through_diversity, R.RANGE_THROUGH_DIVERSITY_SQL),
    (reporting.copresence_age_overlap_by_period, R.COPRESENCE_AGE_OVERLAP_BY_PERIOD_SQL),
    (reporting.genus_turnover, diversity.GENUS_TURNOVER_SQL),
    (reporting.local_extinction_loss, diversity.LOCAL_EXTINCTION_LOSS_SQL),
    (reporting.rarefied_genus_diversity, diversity.RAREFIED_GENUS_DIVERSITY_SQL),
    (reporting.genus_cooccurrence, diversity.GENUS_COOCCURRENCE_SQL),
    (reporting.slicer_kpis, dashboard.SLICER_KPIS_SQL),
    (reporting.label_variants, labels.LABEL_VARIANTS_SQL),
    (warehouse.warehouse_dashboard, dashboard.WAREHOUSE_DASHBOARD_SQL),
    (warehouse.dim_collection, ST.DIM_COLLECTION_SQL),
    (warehouse.dim_taxon, ST.DIM_TAXON_SQL),
    (warehouse.dim_location, ST.DIM_LOCATION_SQL),
    (warehouse.dim_time, ST.DIM_TIME_SQL),
    (warehouse.fact_occurrence, ST.FACT_OCCURRENCE_SQL),
    (warehouse.typed_export, ST.TYPED_EXPORT_SQL),
    (warehouse.star_reconciliation, ST.STAR_RECONCILIATION_SQL),
    (warehouse.collection_formation_conflicts, ST.COLLECTION_FORMATION_CONFLICTS_SQL),
    (warehouse.star_denormalize, ST.STAR_DENORMALIZE_SQL),
    (warehouse.validate_warehouse, V.VALIDATE_WAREHOUSE_SQL),
    (warehouse.primary_key_violations, V.PRIMARY_KEY_VIOLATIONS_SQL),
    (warehouse.orphan_foreign_keys, V.ORPHAN_FOREIGN_KEYS_SQL),
    (warehouse.not_null_violations, V.NOT_NULL_VIOLATIONS_SQL),
    (warehouse.domain_violations, V.DOMAIN_VIOLATIONS_SQL),
    (warehouse.width_violations, V.WIDTH_VIOLATIONS_SQL),
    (warehouse.warehouse_row_counts, V.WAREHOUSE_ROW_COUNTS_SQL),
    (loading.star_full_refresh, loading.STAR_FULL_REFRESH_SQL),
    (loading.star_merge_load, merge.MERGED_FACT_SQL),
    (loading.warehouse_repair, repair.REPAIRED_FACT_SQL),
]
CASES = [c for c in CASES if c[1] is not None]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, small_dir, odd_dir, which, job, sql):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same(job(spark, data_dir), duckdb_over(data_dir), sql)
