"""Target encoding of areas and cuisines by failure rate.

Fitting and encoding are separate steps, so rates fitted on the training years or on the stored
table can be applied to unseen rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, upper

from platewatch import presets
from platewatch.functions.basic import lookup
from platewatch.functions.sql import literal
from platewatch.operators.joins import salted_join
from platewatch.schema import LABEL
from platewatch.session import BROADCAST_ROWS
from platewatch.sources.scratch import checkpoint
from platewatch.sources.tables import read_stage, write_stage

AREAS = ("zipcode", "nta", "community_board")
CUISINE = "cuisine_description"
OVERALL = "overall"


def fit_rates(
    df: DataFrame,
    label: str = LABEL,
    min_rows: Mapping[str, int] = presets.MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Compute `row_count` and `fail_rate` per `encoder` and `category` in a single pass.

    Each column in `min_rows` that exists in `df` gets an encoder. Categories below that column's
    minimum row count are dropped. The `overall` encoder covers all rows.
    """
    encoders = {name: f"string({name})" for name in min_rows if name in df.columns}
    encoders[OVERALL] = "'All'"
    stack_args = ", ".join(
        f"{literal(name)}, {category}" for name, category in encoders.items()
    )
    return (
        df.selectExpr(
            f"stack({len(encoders)}, {stack_args}) AS (encoder, category)", label
        )
        .filter("category IS NOT NULL")
        .groupBy("encoder", "category")
        .agg(expr("count(*) AS row_count"), expr(f"avg({label}) AS fail_rate"))
        .filter(col("row_count") >= lookup("encoder", min_rows, default=1))
    )


class RiskRates:
    """Materialized output of `fit_rates` that can be joined to batch or streaming DataFrames."""

    def __init__(self, table: DataFrame):
        self.table = table
        row_count, self.overall_rate = table.selectExpr(
            "count(*)", f"max(if(encoder = '{OVERALL}', fail_rate, NULL))"
        ).first()
        self._is_small = row_count <= BROADCAST_ROWS.get(table.sparkSession)

    @classmethod
    def learn(cls, df: DataFrame, label: str = LABEL) -> "RiskRates":
        """Fit failure rates on labelled rows, grouping cuisines case-insensitively."""
        if CUISINE in df.columns:
            df = df.withColumn(CUISINE, upper(CUISINE))
        return cls(checkpoint(fit_rates(df, label)))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "RiskRates":
        return cls(read_stage(spark, f"{directory}/rates", "learned rates"))

    def save(self, directory: str) -> None:
        write_stage(self.table, f"{directory}/rates")

    def attach(
        self, df: DataFrame, encoder: str, category: str, output_column: str
    ) -> DataFrame:
        """Left join the encoder's rate on `category` as `output_column`; null if unmatched."""
        rates_df = self.table.filter(f"encoder = {literal(encoder)}")
        lookup_df = rates_df.selectExpr(
            "category AS _category", f"fail_rate AS {output_column}"
        )
        if self._is_small:
            join_condition = expr(f"_category = string({category})")
            return df.join(broadcast(lookup_df), join_condition, "left").drop(
                "_category"
            )
        keyed_df = df.selectExpr("*", f"string({category}) AS _category")
        counts_df = rates_df.selectExpr("category AS _category", "row_count")
        return salted_join(keyed_df, lookup_df, "_category", key_counts=counts_df).drop(
            "_category"
        )


def borough_prior(df: DataFrame) -> Column:
    """Return the borough's prior failure rate, or the city-wide prior for an unknown borough."""
    if "boro" not in df.columns:
        return lit(presets.DEFAULT_PRIOR)
    return lookup("upper(boro)", presets.BOROUGH_PRIORS, presets.DEFAULT_PRIOR)


def add_area_risk(df: DataFrame, rates: RiskRates) -> DataFrame:
    """Add the failure rate of the zip code, neighbourhood and community board.

    Missing rates fall back from neighbourhood to zip code to the borough prior.
    A missing community board rate falls back to the city-wide prior.
    """
    areas = [area for area in AREAS if area in df.columns]
    prior = (
        "borough_risk_score"
        if "borough_risk_score" in df.columns
        else borough_prior(df)
    )
    fallbacks = {
        "zipcode": [prior],
        "nta": ["_zipcode_rate", prior] if "zipcode" in areas else [prior],
        "community_board": [lit(presets.DEFAULT_PRIOR)],
    }
    for area in areas:
        df = rates.attach(df, area, area, f"_{area}_rate")
    scores = {
        f"{area}_risk_score": coalesce(f"_{area}_rate", *fallbacks[area])
        for area in areas
    }
    return df.withColumns(scores).drop(*(f"_{area}_rate" for area in areas))


def add_cuisine_risk(
    df: DataFrame,
    rates: RiskRates | None,
    priors: Mapping[str, float] = presets.CUISINE_PRIORS,
) -> DataFrame:
    """Add cuisine risk from its fixed prior, falling back to its fitted rate, then the overall rate.

    Without fitted rates, cuisines that have no prior fall back to the city-wide prior.
    """
    if CUISINE not in df.columns:
        return df
    cuisine = f"upper({CUISINE})"
    fallback = literal(presets.DEFAULT_PRIOR)
    if rates is not None:
        df = rates.attach(df, CUISINE, cuisine, "_cuisine_rate")
        fallback = f"coalesce(_cuisine_rate, {literal(rates.overall_rate)}, {fallback})"
    risk_score = coalesce(lookup(cuisine, priors), expr(fallback))
    return df.withColumn("cuisine_risk_score", risk_score).drop("_cuisine_rate")
