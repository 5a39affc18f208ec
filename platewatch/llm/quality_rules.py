"""Filter out documents that fail fixed rules or are outliers for their language and source.

Uses only SQL functions. Text statistics are computed once; the fit reads six features per document.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, sqrt, struct, when

from platewatch.llm.documents import doc_key, filter_by_keys
from platewatch.llm.expressions import let, text_or_empty
from platewatch.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    with_distances,
)
from platewatch.llm.text_statistics import text_counts, text_ratios
from platewatch.operators.joins import lookup_join
from platewatch.sources.scratch import materialize, materialize_and_clean_up

# Minimum standard deviation of each `text_ratios` feature. Most prose has no symbols or duplicate
# lines, so without these floors a single occurrence would give a document an infinite distance.
MIN_STDDEV = {
    "word_length": 0.05,
    "symbols": 0.03,
    "capitals": 0.05,
    "non_letters": 0.05,
    "vocabulary": 0.03,
    "dup_lines": 0.15,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than `min_words` words, or more than
    `max_repeat_percent` of them in repeated runs. Otherwise it is an outlier if its distance has a
    tail probability below `outlier_chance` under its cohort's normal distribution. A cohort is a
    language and source pair, and `support` is its assumed inlier fraction. Sources with fewer than
    `min_cohort` documents in a language are too small to fit alone and are pooled into one cohort.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    outlier_chance: float = 1e-6
    support: float = 0.75
    min_cohort: int = 50


DEFAULT_RULES = QualityRules()


def evaluate_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return `doc_id`, `text_counts`, `base_failed`, Mahalanobis `distance` and `kept` per row.

    `docs` requires `doc_id`, `text`, `lang` and `source`; other columns are ignored. Null or empty
    texts have no words and fail the base rules. Failed documents get a null distance and are
    excluded from the fit. A null language or source is a regular value. Duplicates count once in
    the fit and get the same result regardless of id. Empty input yields an empty result.
    """
    return _apply_quality_rules(docs, rules).select(
        "doc_key.doc_id",
        "counts.*",
        "base_failed",
        sqrt("distance").alias("distance"),
        "kept",
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, preserving all columns.

    Rows with the same id and text count as one document, dropped if any of its cohorts rejects it.
    """

    def find_rejected_keys() -> DataFrame:
        return _apply_quality_rules(docs, rules).filter("NOT kept").select("doc_key")

    return filter_by_keys(
        docs, materialize_and_clean_up(find_rejected_keys, "rejected"), "left_anti"
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    with_counts = docs.select(
        doc_key().alias("doc_key"),
        struct("lang", "source").alias("origin"),
        let(text_or_empty(), text_counts).alias("counts"),
    )
    counts = col("counts")
    ratios = text_ratios(counts)
    base_failed = (counts["n_words"] < rules.min_words) | (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    doc_stats = materialize(with_counts, "counts").select(
        "*",
        base_failed.alias("base_failed"),
        when(~base_failed, array(*(ratios[name] for name in MIN_STDDEV))).alias(
            "point"
        ),
    )
    with_cohorts = _with_cohorts(doc_stats, rules.min_cohort)
    estimates = fit_mcd(
        with_cohorts.filter("NOT base_failed"), [*MIN_STDDEV.values()], rules.support
    )
    cutoff = chi_square_quantile(1 - rules.outlier_chance, len(MIN_STDDEV))
    return with_distances(
        with_cohorts, estimates, len(MIN_STDDEV), "doc_key"
    ).withColumn("kept", coalesce(col("distance") <= cutoff, lit(False)))


def _with_cohorts(doc_stats: DataFrame, min_cohort_size: int) -> DataFrame:
    source_counts = doc_stats.filter("NOT base_failed").groupBy("origin").count()
    large_sources = materialize(
        source_counts.filter(col("count") >= min_cohort_size), "origins"
    )
    is_large = col("count").isNotNull()
    cohort = struct(
        "origin.lang",
        when(is_large, col("origin.source")).alias("source"),
        (~is_large).alias("pooled"),
    )
    return lookup_join(
        doc_stats, large_sources, "origin", spread_by="doc_key"
    ).withColumn("cohort", cohort)
