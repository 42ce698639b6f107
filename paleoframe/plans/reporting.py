"""Report jobs over the clean occurrences of a data folder: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paleoframe.operators import areas, dashboard, diversity, labels
from paleoframe.operators import reports as R
from paleoframe.plans import inputs


def clean_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both downloads cleaned into one 23-column occurrence table."""
    return inputs.clean(spark, data_dir)


def occurrences_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean occurrences per dataset and geological period, every period present."""
    return R.occurrences_by_period(inputs.clean(spark, data_dir))


def genus_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known genera per dataset and period, every period present."""
    return R.genus_diversity(inputs.clean(spark, data_dir))


def occurrence_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean occurrences per dataset in right-closed 5 Ma bins of the midpoint age (66-251 Ma)."""
    return R.occurrence_timeline(inputs.clean(spark, data_dir))


def phylum_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant occurrences per period for the five most frequent known plant phyla."""
    return R.phylum_composition(inputs.clean(spark, data_dir))


def top_countries_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen countries with most clean occurrences within each dataset."""
    return R.top_countries_per_dataset(inputs.clean(spark, data_dir))


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude of every clean occurrence with coordinates."""
    return R.map_points(inputs.clean(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per dataset: occurrences, countries, coordinate coverage, top interval and country."""
    return R.dashboard_kpis(inputs.clean(spark, data_dir))


def dashboard_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean occurrences restricted to chosen periods, datasets and countries."""
    return R.dashboard_slice(inputs.clean(spark, data_dir))


def map_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean occurrences per 5-degree map cell and dataset."""
    return R.map_density(inputs.clean(spark, data_dir))


def compare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dinosaur and plant counts side by side per country and per interval."""
    return R.compare_datasets(inputs.clean(spark, data_dir))


def top_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent known genera, families and names per dataset, and the top countries overall."""
    return R.top_taxa(inputs.clean(spark, data_dir))


def missing_coords_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean occurrences without coordinates per dataset and country."""
    return R.missing_coords_breakdown(inputs.clean(spark, data_dir))


def copresence_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells and periods holding both dinosaur and plant occurrences."""
    return R.copresence_cells(inputs.clean(spark, data_dir))


def copresence_age_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per map cell, dinosaur-plant occurrence pairs whose age intervals overlap (counted without forming pairs)."""
    return R.copresence_age_overlap(inputs.clean(spark, data_dir))


def shared_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known formations and collections holding both dinosaur and plant occurrences."""
    return R.shared_sites(inputs.clean(spark, data_dir))


def diversity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known plant genera per 5 Ma bin and the change from the next older bin."""
    return R.diversity_trend(inputs.clean(spark, data_dir))


def taxon_geographic_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries, map cells and latitude span of each species-rank name."""
    return R.taxon_geographic_range(inputs.clean(spark, data_dir))


def peak_biodiversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods ranked by distinct known (dataset, genus) pairs."""
    return R.peak_biodiversity(inputs.clean(spark, data_dir))


def diversity_by_cell_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct known genera per dataset, period and map cell."""
    return R.diversity_by_cell_period(inputs.clean(spark, data_dir))


def approx_genus_diversity_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """As diversity_by_cell_period with genus counts from a fixed-size sketch."""
    return R.approx_genus_diversity_by_cell(inputs.clean(spark, data_dir))


def copresence_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries and periods holding both datasets, with counts and known genera of each."""
    return R.copresence_by_country(inputs.clean(spark, data_dir))


def genus_stratigraphic_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last appearance of each known genus per dataset, with its span, rows and collections."""
    return R.genus_stratigraphic_range(inputs.clean(spark, data_dir))


def range_through_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known genera per dataset and 5 Ma bin, counting a genus in every bin its range reaches."""
    return R.range_through_diversity(inputs.clean(spark, data_dir))


def copresence_age_overlap_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per map cell and plant period, dinosaur-plant pairs whose age intervals overlap."""
    return R.copresence_age_overlap_by_period(inputs.clean(spark, data_dir))


def genus_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast known genera appear and vanish, per dataset and 5 Ma bin."""
    return diversity.genus_turnover(inputs.clean(spark, data_dir))


def local_extinction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species that would be lost if all life in one map cell died out, per dataset and period."""
    return diversity.local_extinction_loss(inputs.clean(spark, data_dir))


def rarefied_genus_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known genera per dataset and period at equal sample size."""
    return diversity.rarefied_genus_diversity(inputs.clean(spark, data_dir))


def slicer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures for every choice of dataset, period and country."""
    return dashboard.slicer_kpis(inputs.clean(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of both downloads that differ only in case, accents or white space."""
    return labels.label_variants(inputs.raw(spark, data_dir))


def misspelled_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of both downloads one character away from a more frequent one, which is suggested."""
    return labels.misspelled_labels(inputs.raw(spark, data_dir))


def peak_biodiversity_certainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each period ranks first, second and third if the finds are drawn anew."""
    return diversity.peak_biodiversity_certainty(inputs.clean(spark, data_dir))


def genus_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dinosaur and plant genera found together, and how much more often than by chance."""
    return diversity.genus_cooccurrence(inputs.clean(spark, data_dir))


def species_range_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area on the globe that each species covered, as a measure of its safety from local extinctions."""
    return areas.species_range_area(inputs.clean(spark, data_dir))
