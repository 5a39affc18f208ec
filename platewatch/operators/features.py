"""Build the feature table: one row per record, with its label and features."""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from platewatch import presets
from platewatch.functions import dates
from platewatch.functions.basic import flag, lookup, one_hot
from platewatch.functions.categories import Keywords, first_category, keyword_flags
from platewatch.functions.parsing import stripped
from platewatch.functions.sql import is_in
from platewatch.operators import history
from platewatch.operators.encoders import (
    RiskRates,
    add_area_risk,
    add_cuisine_risk,
    borough_prior,
)
from platewatch.operators.labels import add_label
from platewatch.schema import LABEL
from platewatch.session import apply_session_defaults, run_concurrently
from platewatch.sources.paths import StoragePath
from platewatch.sources.scratch import materialize

FEATURE_INPUTS = (
    *history.TIMELINE_COLUMNS,
    *("boro", "zipcode", "nta", "community_board", "cuisine_description"),
    *("inspection_type", "violation_code", "critical_flag", "score", "grade"),
)
# Input columns that are no longer needed once the timeline features are computed.
_INPUTS_TO_DROP = {
    "boro",
    "inspection_type",
    "violation_code",
    "critical_flag",
    "score",
    "grade",
}


def add_calendar_features(rows: DataFrame, day: str = "inspection_date") -> DataFrame:
    """Add date parts, season and weekday flags, the monthly prior and the year trend."""
    if day not in rows.columns:
        return rows
    return rows.withColumns(
        {
            **dates.date_parts(day),
            **dates.cyclical_month(day),
            **dates.season_flags(day),
            **dates.weekday_flags(day),
            "monthly_risk_score": dates.monthly_risk(day),
            "year_normalized": dates.year_trend(day),
        }
    )


def add_borough_features(rows: DataFrame) -> DataFrame:
    """Add the borough prior, a Manhattan flag and one-hot encoded borough columns."""
    if "boro" not in rows.columns:
        return rows
    return rows.withColumns(
        {
            "borough_risk_score": borough_prior(rows),
            "is_manhattan": flag("upper(boro) = 'MANHATTAN'"),
            **one_hot(f"upper({stripped('boro')})", presets.BOROUGHS, "boro"),
        }
    )


def add_borough_centres(rows: DataFrame) -> DataFrame:
    """Add the coordinates of the borough's centre; null for an unknown borough."""
    centres = presets.BOROUGH_CENTRES.items()
    return rows.withColumns(
        {
            "centre_latitude": lookup(
                "upper(boro)", {name: point[0] for name, point in centres}
            ),
            "centre_longitude": lookup(
                "upper(boro)", {name: point[1] for name, point in centres}
            ),
        }
    )


def add_cuisine_flags(rows: DataFrame) -> DataFrame:
    """Flag known high-risk and low-risk cuisines."""
    if "cuisine_description" not in rows.columns:
        return rows
    cuisine = "upper(cuisine_description)"
    return rows.withColumns(
        {
            "is_high_risk_cuisine": flag(is_in(cuisine, presets.HIGH_RISK_CUISINES)),
            "is_low_risk_cuisine": flag(is_in(cuisine, presets.LOW_RISK_CUISINES)),
        }
    )


def add_cuisine_categories(
    rows: DataFrame, categories: Keywords = presets.CUISINE_CATEGORIES
) -> DataFrame:
    """Add the cuisine category and its one-hot encoded columns."""
    if "cuisine_description" not in rows.columns:
        return rows
    category = first_category("_cuisine", categories, presets.OTHER_CUISINE)
    return (
        rows.withColumn("_cuisine", upper("cuisine_description"))
        .withColumn("cuisine_category", category)
        .withColumns(
            one_hot("cuisine_category", [*categories, presets.OTHER_CUISINE], "cuisine")
        )
        .drop("_cuisine")
    )


def add_inspection_type_flags(
    rows: DataFrame, flags: Keywords = presets.INSPECTION_TYPE_FLAGS
) -> DataFrame:
    """Flag initial inspections, re-inspections and complaints. A type may set several flags."""
    if "inspection_type" not in rows.columns:
        return rows
    normalized_df = rows.withColumn("_type", upper("inspection_type"))
    return normalized_df.withColumns(keyword_flags("_type", flags)).drop("_type")


def add_text_features(rows: DataFrame) -> DataFrame:
    """Add the rule-based features derived from borough, cuisine and inspection type."""
    return (
        rows.transform(add_borough_features)
        .transform(add_cuisine_flags)
        .transform(add_cuisine_categories)
        .transform(add_inspection_type_flags)
    )


def add_risk_scores(rows: DataFrame, rates: RiskRates) -> DataFrame:
    """Add target-encoded area and cuisine risk scores."""
    return add_cuisine_risk(add_area_risk(rows, rates), rates)


@dataclass(frozen=True)
class FeatureFit:
    """Fitted feature parameters: per-category failure rates and imputation values.

    Fit on the training years to prevent data leakage from the test years, or on the stored
    table so that incoming rows get features consistent with those used in training.
    """

    rates: RiskRates
    typical_history: Mapping[str, float | None]

    @classmethod
    def learn(cls, records: DataFrame) -> "FeatureFit":
        return _build_timeline_and_fit(add_label(records), LABEL, store=False)[1]

    def save(self, directory: str) -> None:
        self.rates.save(directory)
        spark = self.rates.table.sparkSession
        StoragePath(spark, f"{directory}/typical.json").write_text(
            json.dumps(self.typical_history)
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "FeatureFit":
        rates = RiskRates.load(spark, directory)
        return cls(
            rates,
            json.loads(StoragePath(spark, f"{directory}/typical.json").read_text()),
        )


def select_feature_inputs(
    records: DataFrame, extra_columns: Collection[str] = ()
) -> DataFrame:
    """Select only the feature input columns and `extra_columns`."""
    return records.select(
        *(name for name in records.columns if name in {*FEATURE_INPUTS, *extra_columns})
    )


def build_features(
    records: DataFrame,
    label: str = LABEL,
    fit: FeatureFit | None = None,
    needed: Collection[str] | None = None,
) -> DataFrame:
    """Label cleaned records and add all features. No rows are added or dropped.

    The table is shuffled and sorted once. Without `fit`, rates and imputation values are fitted on
    `records`. This materializes the timeline with all input columns, so prune unused columns with
    `select_feature_inputs` first. If `needed` lists the features and inputs required downstream,
    other columns may be omitted.
    """
    apply_session_defaults(records.sparkSession)
    labelled_df = add_label(records, label)
    if fit is not None:
        return _finalize_features(_build_timeline(labelled_df, label), fit)
    return _finalize_features(
        *_build_timeline_and_fit(labelled_df, label, store=True, needed=needed)
    )


def point_in_time_features(versions_df: DataFrame, fit: FeatureFit) -> DataFrame:
    """Compute features for each update in materialized `row_versions`, as of its arrival."""
    return _finalize_features(
        _build_timeline(add_label(versions_df), LABEL, as_of_arrival=True), fit
    )


def _finalize_features(timeline_df: DataFrame, fit: FeatureFit) -> DataFrame:
    imputed_df = history.impute_missing_history(timeline_df, fit.typical_history)
    return add_calendar_features(add_risk_scores(imputed_df, fit.rates))


def _build_timeline(
    labelled_df: DataFrame, label: str, as_of_arrival: bool = False
) -> DataFrame:
    # Row-level features are split between the stages before and after the shuffle. In one stage,
    # codegen would produce a method too large for the JVM to JIT-compile.
    return history.add_timeline_features(
        add_text_features(history.add_violation_flags(labelled_df)),
        history.track_record,
        history.streaks,
        history.cadence,
        history.findings,
        label=label,
        as_of_arrival=as_of_arrival,
    )


def _build_timeline_and_fit(
    labelled_df: DataFrame,
    label: str,
    store: bool,
    needed: Collection[str] | None = None,
) -> tuple[DataFrame, FeatureFit]:
    """Build the timeline and its imputation values while fitting the rates concurrently."""

    def compute_timeline_and_fill_values() -> tuple[DataFrame, dict[str, float | None]]:
        timeline_df = _build_timeline(labelled_df, label)
        if needed is not None:
            input_columns = {*labelled_df.columns} - _INPUTS_TO_DROP
            required_columns = {
                *input_columns,
                "borough_risk_score",
                *history.IMPUTED_COLUMNS,
                *needed,
            }
            timeline_df = timeline_df.drop(*{*timeline_df.columns} - required_columns)
        if store:
            timeline_df = materialize(timeline_df, "timeline")
        return timeline_df, history.compute_imputation_values(timeline_df)

    (timeline_df, fill_values), rates = run_concurrently(
        labelled_df.sparkSession,
        compute_timeline_and_fill_values,
        lambda: RiskRates.learn(labelled_df, label),
    )
    return timeline_df, FeatureFit(rates, fill_values)
