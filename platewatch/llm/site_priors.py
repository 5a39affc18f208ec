"""Estimate document quality priors from URL host and path using hierarchical empirical Bayes.

Host rates vary around the corpus-wide rate of good documents, path rates around their host's rate,
and documents around their path's rate. The three variance components are estimated by nested ANOVA.
They control how strongly a site with few documents is shrunk toward its parent level, as in
Jewell's hierarchical credibility model (1975). Only per-path and per-host sums are required.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
)

from platewatch.operators.joins import lookup_join
from platewatch.sources.scratch import materialize

_MIN_NOISE_VARIANCE = 1e-4


@dataclass(frozen=True)
class HierarchicalPrior:
    """The corpus-wide mean `rate` and the host, path and document variance components."""

    rate: float
    host_variance: float
    path_variance: float
    noise: float

    def precision(self, count: Column) -> Column:
        """Return each document's weight in its host's rate, for a path with `count` documents."""
        return 1 / (count * self.path_variance + self.noise)


def url_levels(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's lowercased host without `www.`, and the first directory of its path."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def with_site_rates(
    docs: DataFrame, spread_by: str = "doc_id"
) -> tuple[DataFrame, HierarchicalPrior]:
    """Add the posterior means `host_rate` and `path_rate`, given each row's `evidence` in [0, 1].

    `docs` must be materialized and have a `site` struct of `host` and `path`, where null is treated
    as a regular value. Rates are leave-one-out to avoid double counting a row's own evidence, so a
    host's only document gets the corpus-wide rate.
    """
    path_stats = docs.groupBy("site").agg(
        F.count("*").cast("double").alias("count"),
        F.sum("evidence").alias("total"),
        F.sum(col("evidence") ** 2).alias("squares"),
    )
    path_stats = materialize(
        path_stats.withColumn("host", struct("site.host")), "paths"
    )
    prior = _fit_hierarchical_prior(path_stats)
    count, total = col("count"), col("total")
    precision = prior.precision(count)
    host_stats = path_stats.groupBy("host").agg(
        F.sum(precision * count).alias("host_weight"),
        F.sum(precision * total).alias("host_total"),
    )
    site_stats = lookup_join(
        path_stats, materialize(host_stats, "hosts"), "host", spread_by="site"
    )

    loo_count = count - 1
    loo_total = total - col("evidence")
    loo_precision = prior.precision(loo_count)
    host_weight = col("host_weight") - precision * count + loo_precision * loo_count
    host_total = col("host_total") - precision * total + loo_precision * loo_total
    host_rate = (prior.rate + prior.host_variance * host_total) / (
        1 + prior.host_variance * host_weight
    )
    path_rate = loo_precision * (
        prior.path_variance * loo_total + prior.noise * host_rate
    )
    joined = lookup_join(
        docs, materialize(site_stats, "sites"), "site", spread_by=spread_by
    )
    rates = host_rate.alias("host_rate"), path_rate.alias("path_rate")
    return joined.select(*docs.columns, *rates), prior


def _fit_hierarchical_prior(path_stats: DataFrame) -> HierarchicalPrior:
    """Estimate the variance components by the method of moments, clamping negatives to zero."""
    sums = (
        path_stats.groupBy("host")
        .agg(
            expr("sum(count) AS count"),
            expr("sum(total) AS total"),
            expr("sum(squares) AS squares"),
            expr("count(*) AS paths"),
            expr("sum(total * total / count) AS path_squares"),
            expr("sum(count * count) AS path_pairs"),
        )
        .selectExpr(
            "count(*) AS hosts",
            *(
                f"sum({name}) AS {name}"
                for name in ("total", "squares", "paths", "path_squares")
            ),
            "sum(count) AS documents",
            "sum(total * total / count) AS host_squares",
            "sum(path_pairs / count) AS path_size_by_host",
            "sum(path_pairs) / sum(count) AS path_size",
            "sum(count * count) / sum(count) AS host_size",
        )
        .first()
    )
    if not sums.hosts:
        return HierarchicalPrior(0.5, 0.0, 0.0, 0.25)

    def estimate_variance(excess_squares: float, dof: float) -> float:
        return max(excess_squares / dof, 0.0) if dof > 0.5 else 0.0

    rate = sums.total / sums.documents
    noise = estimate_variance(
        sums.squares - sums.path_squares, sums.documents - sums.paths
    )
    noise = max(
        noise if sums.documents > sums.paths else rate * (1 - rate), _MIN_NOISE_VARIANCE
    )
    path_variance = estimate_variance(
        sums.path_squares - sums.host_squares - (sums.paths - sums.hosts) * noise,
        sums.documents - sums.path_size_by_host,
    )
    path_contribution = path_variance * (sums.path_size_by_host - sums.path_size)
    host_variance = estimate_variance(
        sums.host_squares
        - rate * sums.total
        - (sums.hosts - 1) * noise
        - path_contribution,
        sums.documents - sums.host_size,
    )
    return HierarchicalPrior(rate, host_variance, path_variance, noise)
