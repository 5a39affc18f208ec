"""Streaming cleaning, upserts, encoding and alerting for incoming records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from platewatch.functions.basic import row_hash
from platewatch.functions.categories import violation_kind
from platewatch.jobs.incremental import merge_updates
from platewatch.operators.cleaning import clean_values, drop_invalid_rows, empty_to_null
from platewatch.operators.encoders import AREAS, RiskRates, add_area_risk
from platewatch.schema import RECORD_FIELDS
from platewatch.sources.json_records import parse_payloads
from platewatch.sources.keyed_table import KeyedTable
from platewatch.streaming.runner import for_each_tagged_batch, pre_deduplicate


def clean_and_deduplicate(payloads: DataFrame, as_of: date | None = None) -> DataFrame:
    """Parse payloads into valid, deduplicated records. State holds only a hash of each record.

    Without `as_of`, future-dated records are detected using each batch's processing date.
    """
    records = (
        parse_payloads(payloads.select("payload"))
        .observe("payloads", expr("count(if(is_record, NULL, 1)) AS skipped_payloads"))
        .filter("is_record")
        .transform(empty_to_null)
        .select(*RECORD_FIELDS, row_hash(RECORD_FIELDS).alias("digest"))
    )
    return _deduplicate(
        drop_invalid_rows(clean_values(records), as_of), ["digest"]
    ).drop("digest")


def upsert_updates(updates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert each batch of new and corrected rows into a table created by `store_records`."""

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        if table.upserted(tag) is None:
            merge_updates(table, batch_df, tag)

    return for_each_tagged_batch(updates, upsert_batch)


def detect_high_risk_alerts(updates: DataFrame) -> DataFrame:
    """Emit one alert per inspection and high-risk violation type, on its first occurrence."""
    alert_kind = violation_kind("violation_code").alias("alert_kind")
    alerts = updates.select("camis", "inspection_date", alert_kind)
    return _deduplicate(
        alerts.filter("camis IS NOT NULL AND alert_kind IS NOT NULL"), alerts.columns
    )


def encode_updates(updates: DataFrame, rates: RiskRates) -> DataFrame:
    """Deduplicate updates by `update_id` and add area risk scores from the static `rates`."""
    deduped_df = _deduplicate(
        updates.select("update_id", "row_id", "boro", *AREAS), ["update_id"]
    )
    return add_area_risk(deduped_df, rates).select(
        "update_id", "row_id", *(f"{area}_risk_score" for area in AREAS)
    )


def _deduplicate(df: DataFrame, keys: list[str]) -> DataFrame:
    return pre_deduplicate(df, keys).dropDuplicates(keys)
