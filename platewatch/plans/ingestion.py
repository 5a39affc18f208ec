"""Queries that ingest, clean, validate and export inspection records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewatch import presets
from platewatch.jobs import ingest, publish
from platewatch.operators import cleaning, quality
from platewatch.plans.inputs import EXPORT_DATE, records
from platewatch.sources.csv_files import write_text_files
from platewatch.sources.scratch import create_scratch_path
from platewatch.sources.tables import read_stage, read_table, table_path, write_stage


def ingest_export_files(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Write the CSV exports to a landing directory, ingest them, and return the cleaned table."""
    landing_dir = create_scratch_path(spark, "exports")
    write_text_files(
        read_table(spark, data_dir, "export_files"), "csv_text", landing_dir
    )
    return ingest.ingest_csv(
        spark, landing_dir, create_scratch_path(spark, "cleaned"), as_of
    )


def ingest_api_records(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Ingest JSON records from the open data API and return the cleaned table."""
    payloads_df = read_table(spark, data_dir, "api_records")
    return ingest.ingest_json(payloads_df, create_scratch_path(spark, "cleaned"), as_of)


def clean_export_rows(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Deduplicate the raw export, cast and standardize its columns, and drop invalid rows."""
    return cleaning.clean(read_stage(spark, table_path(data_dir, "export_rows")), as_of)


def cleaning_funnel(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Count the export rows removed by each cleaning rule."""
    return cleaning.cleaning_funnel(read_table(spark, data_dir, "export_rows"), as_of)


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the export's unparseable dates and numbers, which cleaning silently sets to null."""
    return quality.unreadable_values(read_table(spark, data_dir, "export_rows"))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the export columns that have missing values by descending missing count."""
    return quality.missing_profile(read_table(spark, data_dir, "export_rows"))


def audit_restaurant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each restaurant ID in the export is a valid eight-digit ID."""
    return quality.audit_ids(read_table(spark, data_dir, "export_rows"))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an exploratory analysis of the raw export and return its breakdown by section."""
    raw_df = read_table(spark, data_dir, "export_rows")
    return publish.publish_exploration(
        raw_df, create_scratch_path(spark, "exploration")
    )


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the cleaned table has the columns, rows, dates and scores needed for modelling."""
    return quality.validate(read_stage(spark, table_path(data_dir, "inspections")))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cleaned table's size, restaurant count, date range and null count."""
    return quality.summarize(read_stage(spark, table_path(data_dir, "inspections")))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each borough and each of the ten most frequent cuisines."""
    return quality.category_counts(records(spark, data_dir))


def export_restaurant_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as CSV sorted by restaurant and date, and read it back with types."""
    return publish.export_timelines(
        records(spark, data_dir), create_scratch_path(spark, "timelines")
    )


def draw_development_sample(
    spark: SparkSession, data_dir: str, size: int = 5000, seed: int = presets.SEED
) -> DataFrame:
    """Write a reproducible sample as CSV, stratified by borough, year and outcome."""
    output_path = create_scratch_path(spark, "sample")
    return publish.publish_sample(records(spark, data_dir), output_path, size, seed)


def store_records_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as Parquet partitioned by year, and read it back."""
    return write_stage(
        records(spark, data_dir), create_scratch_path(spark, "records"), by_year=True
    )
