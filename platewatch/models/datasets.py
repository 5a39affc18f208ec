"""Training data preparation: model matrix, train/test split, scaling and cross-validation folds."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr

from platewatch import presets
from platewatch.functions.sql import is_in, literal, quoted
from platewatch.operators.ordered import RowIndex, GroupTotal, scan
from platewatch.schema import VIOLATION_FEATURE_COLUMNS, LABEL, MODEL_FEATURES
from platewatch.sources.scratch import checkpoint, materialize
from platewatch.sources.tables import create_small_table

log = logging.getLogger(__name__)

IS_TRAINING = "data_split = 'train'"
IS_TEST = "data_split = 'test'"


def feature_names(df: DataFrame) -> list[str]:
    """Return the model features present in `df`, in model matrix order."""
    columns = set(df.columns)
    return [name for name in MODEL_FEATURES if name in columns]


def add_split(df: DataFrame, test_year: int = presets.FIRST_TEST_YEAR) -> DataFrame:
    """Mark rows before `test_year` as `train` and the rest as `test`."""
    split_expr = f"if(year(inspection_date) < {int(test_year)}, 'train', 'test')"
    return df.withColumn("data_split", expr(split_expr))


def numeric_feature_exprs(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return SQL that casts each feature to double and replaces null, NaN and infinity with 0."""
    dtypes = dict(df.dtypes)

    def cast_to_double(name: str) -> str:
        if dtypes[name] in ("float", "double"):
            return f"if(abs({name}) < double('Infinity'), double({name}), 0D) AS {name}"
        return f"coalesce(double({name}), 0D) AS {name}"

    return [cast_to_double(name) for name in features]


def model_matrix(
    features_df: DataFrame,
    test_year: int = presets.FIRST_TEST_YEAR,
    label: str = LABEL,
    keep: Sequence[str] = (),
    without_findings: bool = False,
) -> DataFrame:
    """Select the row ID, split, label, `keep` columns and model features as non-null doubles.

    `without_findings` excludes features derived from the inspection's own findings. This does not
    remove all leakage, because a record's history includes earlier records of the same inspection.
    """
    excluded = VIOLATION_FEATURE_COLUMNS if without_findings else ()
    features = [name for name in feature_names(features_df) if name not in excluded]
    return add_split(features_df, test_year).selectExpr(
        "row_id",
        "data_split",
        f"{label} AS {LABEL}",
        *keep,
        *numeric_feature_exprs(features_df, features),
    )


def log_splits(df: DataFrame) -> None:
    """Log the row count and failure rate of each split."""
    split_stats = df.groupBy("data_split").agg(count("*"), avg(LABEL))
    for split, row_count, fail_rate in split_stats.collect():
        log.info("Split %s: %d rows, %.1f%% failed", split, row_count, 100 * fail_rate)


def store_matrix(matrix: DataFrame) -> DataFrame:
    """Materialize the matrix partitioned by split, so later passes read only the split they need."""
    materialized_df = materialize(matrix, "matrix", partition_by="data_split")
    log_splits(materialized_df)
    return materialized_df


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Compute the row count and balanced class weight for each split and class."""
    split_window = "OVER (PARTITION BY data_split)"
    return (
        df.groupBy("data_split", label)
        .agg(expr("count(*) AS row_count"))
        .selectExpr(
            "*",
            f"sum(row_count) {split_window} AS split_rows",
            f"count(*) {split_window} AS classes",
            f"sum(row_count * {label}) {split_window} AS failed_rows",
        )
        .selectExpr(
            "* EXCEPT (classes, failed_rows)",
            "row_count / split_rows AS class_share",
            "split_rows / (classes * row_count) AS class_weight",
            "try_divide(split_rows - failed_rows, failed_rows) AS passed_per_failed",
        )
    )


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Count the passed (0) and failed (1) rows."""
    passed, failed = df.selectExpr(
        f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
    ).first()
    return {0: passed, 1: failed}


@dataclass(frozen=True)
class Scaler:
    """Standardizes features by mean and population standard deviation (1 for constant features)."""

    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler | None":
        """Compute the feature statistics in one pass. Return None if `df` is empty."""
        # Long format keeps the aggregate narrow enough for Spark's code generation.
        stats = (
            df.selectExpr(f"posexplode(array({', '.join(map(quoted, features))}))")
            .groupBy("pos")
            .agg(
                expr("if(min(col) = max(col), min(col), avg(col))"),
                expr("if(min(col) = max(col), 1D, stddev_pop(col))"),
            )
            .collect()
        )
        moments = {
            features[index]: (mean, stddev) for index, mean, stddev in sorted(stats)
        }
        return cls(moments) if moments else None

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaler":
        rows = table.select("feature", "feature_mean", "feature_scale").collect()
        return cls({name: (mean, stddev) for name, mean, stddev in rows})

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(name, *stats) for name, stats in self.moments.items()]
        return create_small_table(
            spark, rows, "feature string, feature_mean double, feature_scale double"
        )

    def z_score(self, feature: str) -> str:
        """Return the SQL expression for a feature's z-score."""
        mean, stddev = self.moments[feature]
        return f"(({quoted(feature)} - {literal(mean)}) / {literal(stddev)})"

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the features with their z-scores."""
        return df.withColumns({name: expr(self.z_score(name)) for name in self.moments})


def add_folds(
    df: DataFrame,
    fold_counts: Sequence[int],
    order_by: Sequence[str],
    label: str = LABEL,
) -> DataFrame:
    """Add a stratified k-fold column `fold_of_k` for each k in `fold_counts`.

    Each class is sorted ascending by `order_by` and split into contiguous folds that differ in
    size by at most one, larger ones first, so every fold preserves the overall class balance.
    """

    def build_fold_expr(k: int) -> str:
        base_size = f"(_class_size div {k})"
        remainder = f"(_class_size % {k})"
        return (
            f"int(if(_number < {remainder} * ({base_size} + 1), _number div ({base_size} + 1),"
            f" (_number - {remainder}) div {base_size})) AS fold_of_{k}"
        )

    indexed_df = scan(
        df, [label], order_by, {"_number": RowIndex(), "_class_size": GroupTotal("1")}
    )
    return indexed_df.selectExpr(
        "* EXCEPT (_number, _class_size)", *map(build_fold_expr, fold_counts)
    )


def add_folds_by_boundaries(
    df: DataFrame, fold_counts: Sequence[int], order_by: Sequence[str]
) -> DataFrame:
    """Assign the same folds as `add_folds` to a materialized matrix without shuffling its features.

    Only the `order_by` columns are sorted, to find the fold boundaries that each row is compared
    with. If tied sort keys span a boundary, fall back to checkpointing the result of `add_folds`.
    """
    fold_starts = {
        (label, k): [n * (size // k) + min(n, size % k) for n in range(1, k)]
        for label, size in class_sizes(df).items()
        for k in fold_counts
    }
    boundaries = {
        (label, start) for (label, _), starts in fold_starts.items() for start in starts
    }
    sort_key = f"struct({', '.join(order_by)})"
    sort_key_type = df.selectExpr(sort_key).schema[0].dataType.simpleString()
    boundary_df = (
        scan(df.select(LABEL, *order_by), [LABEL], order_by, {"_number": RowIndex()})
        .filter(
            is_in(
                "_number",
                sorted(
                    {start - offset for _, start in boundaries for offset in (0, 1)}
                ),
            )
        )
        .selectExpr(LABEL, "_number", f"to_json({sort_key})")
    )
    json_keys = {
        (label, index): json_key for label, index, json_key in boundary_df.collect()
    }
    if any(
        json_keys[label, start] == json_keys[label, start - 1]
        for label, start in boundaries & {*json_keys}
    ):
        return checkpoint(add_folds(df, fold_counts, order_by))

    def build_fold_expr(label: int, k: int) -> str:
        comparisons = (
            f"int({sort_key} >= from_json({literal(json_keys[label, start])}, '{sort_key_type}'))"
            for start in fold_starts[label, k]
            if (label, start) in json_keys
        )
        return " + ".join(comparisons) or "0"

    folds = (
        f"if({LABEL} = 1, {build_fold_expr(1, k)}, {build_fold_expr(0, k)}) AS fold_of_{k}"
        for k in fold_counts
    )
    return df.selectExpr("*", *folds)
