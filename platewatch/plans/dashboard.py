"""Queries for dashboard pages and analyst reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewatch.jobs import publish
from platewatch.operators import lookups, maps, reports, slices, visits
from platewatch.operators.histograms import histogram
from platewatch.operators.ranking import value_counts
from platewatch.plans.inputs import (
    EXPORT_DATE,
    load_labelled_records,
    load_score_labelled_records,
    records,
)
from platewatch.sources.scratch import create_scratch_path
from platewatch.sources.tables import read_table


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard tables and return one summary row per table."""
    return publish.publish_dashboard(
        records(spark, data_dir), create_scratch_path(spark, "dashboard")
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, restaurant count, failure percentage and latest inspection date."""
    return reports.overview(load_labelled_records(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and failure rate for each of the latest 24 months with data."""
    return reports.monthly_trend(load_labelled_records(spark, data_dir))


def borough_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by failure percentage and by record count."""
    return reports.borough_ranking(load_labelled_records(spark, data_dir))


def riskiest_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 cuisines by failure rate, among those with at least 50 records."""
    return reports.riskiest_cuisines(load_labelled_records(spark, data_dir))


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the borough, cuisine and year filters."""
    return slices.filter_choices(records(spark, data_dir))


def slice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and failure rate for every filter combination."""
    return slices.slice_totals(load_labelled_records(spark, data_dir))


def slice_rows(
    spark: SparkSession,
    data_dir: str,
    boro: str = slices.ALL,
    cuisine: str = slices.ALL,
    year: int | str = slices.ALL,
) -> DataFrame:
    """Return the labelled rows that match the given filters."""
    return slices.filter_slice(
        load_labelled_records(spark, data_dir), boro, cuisine, year
    )


def slice_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each posted grade for every filter combination."""
    return slices.slice_grades(records(spark, data_dir))


def slice_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin score histogram for every filter combination."""
    return slices.slice_histograms(records(spark, data_dir))


def slice_riskiest_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 cuisines by failure rate for every combination of borough and year."""
    return slices.slice_riskiest_cuisines(load_labelled_records(spark, data_dir))


def approx_restaurant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct restaurant count for every filter combination."""
    return slices.slice_restaurant_estimates(records(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate score percentiles for every combination of borough and year."""
    return slices.slice_score_quantiles(records(spark, data_dir))


def borough_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant count, mean score and score-based failure rate per borough."""
    return reports.borough_profile(load_score_labelled_records(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of all scores with 50 equal-width bins."""
    return histogram(records(spark, data_dir), "score", bins=50)


def seasonal_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score-based failure rate by calendar month and by weekday."""
    return reports.seasonal_rates(load_score_labelled_records(spark, data_dir))


def critical_flag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count per critical flag and the overall percentage of critical rows."""
    return reports.critical_flag_profile(records(spark, data_dir))


def riskiest_common_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cuisines by score-based failure rate, among those with 100+ restaurants."""
    return reports.riskiest_common_cuisines(
        load_score_labelled_records(spark, data_dir)
    )


def top_violation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequently cited violation codes."""
    counts_df = value_counts(records(spark, data_dir), "violation_code", limit=20)
    return counts_df.select("violation_code", "place", "row_count")


def grade_score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate posted grades against the grades derived from scores."""
    return reports.grade_score_agreement(records(spark, data_dir))


def reinspection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly reinspection counts, correction rate and median wait for failed inspections."""
    return visits.compute_reinspection_outcomes(load_labelled_records(spark, data_dir))


def violation_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each violation code's repeat rate and failure rate at the next inspection."""
    return visits.violation_recurrence(load_labelled_records(spark, data_dir))


def inspection_priority_list(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return the 100 highest-risk overdue restaurants in each borough."""
    return visits.build_priority_list(load_labelled_records(spark, data_dir), as_of)


def search_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and first ten matches for each restaurant name search."""
    searches_df = read_table(spark, data_dir, "name_searches")
    return lookups.search_names(records(spark, data_dir), searches_df)


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each user-entered restaurant ID."""
    return lookups.lookup_ids(
        records(spark, data_dir), read_table(spark, data_dir, "id_lookups")
    )


def risk_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's risk card: historical failure rate, risk level and advice."""
    return publish.history_cards(publish.rated_records(records(spark, data_dir)))


def risk_map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 1,000 geocoded records, coloured by historical failure rate."""
    return maps.map_sample(publish.rated_records(records(spark, data_dir)))


def risk_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all geocoded records into 0.01-degree grid cells."""
    return maps.map_cells(load_labelled_records(spark, data_dir))
