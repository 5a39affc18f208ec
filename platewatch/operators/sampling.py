"""Deterministic sampling of records, stratified by borough, year and outcome."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, struct, year

from platewatch import presets
from platewatch.operators.joins import lookup_join
from platewatch.operators.labels import add_label
from platewatch.operators.ordered import RowIndex, scan
from platewatch.schema import LABEL
from platewatch.sources.scratch import materialize

_RANDOM_KEY_RANGE = 2**53


def stratified_sample(
    df: DataFrame, sample_size: int = 5000, seed: int = presets.SEED
) -> DataFrame:
    """Sample exactly `sample_size` records (or all, if fewer) in proportion to stratum size.

    Adds the stratum's year, label, `stratum_rows` and `drawn_rows`, and each record's rank within
    it, `draw_no`. Records with the smallest ID hashes are selected, regardless of partitioning.
    Only a slightly larger candidate set is sorted; the odds of a shortfall are below 1 in 10**13.
    """
    stratified_df = add_label(df).withColumn("inspection_year", year("inspection_date"))
    stratified_df = stratified_df.withColumn(
        "_stratum", struct("boro", "inspection_year", LABEL)
    )
    quotas_df = materialize(_allocate_quotas(stratified_df, sample_size), "quotas")
    candidates_df = (
        lookup_join(stratified_df, quotas_df, "_stratum", "inner")
        .withColumn(
            "_draw", expr(f"pmod(xxhash64({int(seed)}, row_id), {_RANDOM_KEY_RANGE})")
        )
        .filter(
            f"_draw / {_RANDOM_KEY_RANGE} < (drawn_rows + 8 * sqrt(drawn_rows) + 64) / stratum_rows"
        )
    )
    ranked_df = scan(
        materialize(candidates_df, "shortlist"),
        ["_stratum"],
        ["_draw", "row_id"],
        {"_no": RowIndex()},
    )
    extra_cols = (
        "inspection_year",
        LABEL,
        "_no + 1 AS draw_no",
        "stratum_rows",
        "drawn_rows",
    )
    return ranked_df.filter("_no < drawn_rows").selectExpr(*df.columns, *extra_cols)


def _allocate_quotas(stratified_df: DataFrame, sample_size: int) -> DataFrame:
    """Allocate the sample size across strata using the largest remainder method."""
    return (
        stratified_df.groupBy("_stratum")
        .agg(count("*").alias("stratum_rows"))
        .selectExpr("*", "sum(stratum_rows) OVER () AS total")
        .selectExpr("*", f"least({int(sample_size)}L, total) AS wanted")
        .selectExpr("*", "cast(stratum_rows AS decimal(18, 0)) * wanted AS claim")
        .selectExpr(
            "*",
            "wanted - sum(claim div total) OVER () AS spare",
            "row_number() OVER (ORDER BY claim % total DESC, _stratum) AS turn",
        )
        .withColumn("drawn_rows", expr("claim div total + int(turn <= spare)"))
        .filter("drawn_rows > 0")
        .select("_stratum", "stratum_rows", "drawn_rows")
    )
