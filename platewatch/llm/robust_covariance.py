"""Minimum-covariance-determinant estimates for any number of cohorts, in SQL.

The estimate is the mean and covariance of the share of a cohort's points whose covariance has the
least determinant, so the other points cannot distort it. It is found as in FAST-MCD (Rousseeuw and
Van Driessen, 1999). A concentration step keeps the points nearest to an estimate and estimates
again. Many trials, each started from a handful of points, take two steps, and the best goes on
until it settles. A fixed ridge keeps every estimate invertible (Boudt et al., 2020).

One step is one pass for all cohorts and trials. Points are summed, in each task first, into shells
of equal distance, and the innermost shells are added up. So no task ever holds a cohort.
"""

from collections.abc import Sequence
from itertools import count
from math import exp, lgamma, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from platewatch.functions.sql import literal
from platewatch.operators.joins import lookup_join
from platewatch.operators.ranking import get_first_per_group, rank_rows
from platewatch.sources.scratch import materialize

# With six dimensions and a fifth of outliers, some trial starts from none in 99.6% of cohorts.
_TRIALS = 24
_TRIAL_STEPS = 2
# The shells within which the squared distance doubles. Trials need only a rough ranking.
_TRIAL_SHELLS, _FINAL_SHELLS = 2, 8


def fit_mcd(
    points: DataFrame,
    ridge: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.02,
    max_steps: int = 20,
) -> DataFrame:
    """Fit each `cohort` of a table of `point` arrays. Equal points of a cohort count once.

    `ridge` has the least standard deviation of each dimension, and `support` is the share of points
    to keep. Steps end once no cohort's log-determinant moves by more than `tolerance`. The stored
    result has a row per cohort: `center`, the covariance's Cholesky `factor` and `log_det`.
    """
    # With few cohorts in each task, the sums per task stay few as well.
    drawn = (
        points.select("cohort", "point")
        .distinct()
        .withColumn("draw", xxhash64("point"))
    )
    drawn = materialize(drawn.repartitionByRange("cohort", "draw"), "points")

    def concentrated(estimates: DataFrame, shells: int) -> DataFrame:
        measured = with_distances(drawn, estimates, len(ridge), "draw")
        return _estimate_covariance(
            _support_moments(measured, len(ridge), support, shells), ridge, support
        )

    trials = _estimate_covariance(_initial_moments(drawn, len(ridge)), ridge, support)
    for _ in range(_TRIAL_STEPS):
        trials = concentrated(materialize(trials, "trials"), _TRIAL_SHELLS)
    estimates = materialize(
        get_first_per_group(trials, ["cohort"], ["log_det", "trial"]), "estimates"
    )
    for _ in range(max_steps):
        estimates = materialize(concentrated(estimates, _FINAL_SHELLS), "estimates")
        if estimates.filter(col("change") > tolerance).isEmpty():
            break
    return estimates.drop("trial", "change")


def with_distances(
    points: DataFrame, estimates: DataFrame, dimensions: int, spread_by: str = "point"
) -> DataFrame:
    """Add each cohort's estimate and the squared Mahalanobis `distance`; null if it has none."""
    whitened = [
        f"(point[{i}] - center[{i}]"
        + "".join(f" - factor[{_tril_index(i, j)}] * z{j}" for j in range(i))
        + f") / factor[{_tril_index(i, i)}] AS z{i}"
        for i in range(dimensions)
    ]
    squares = " + ".join(f"z{i} * z{i}" for i in range(dimensions))
    joined = lookup_join(points, estimates, "cohort", spread_by=spread_by)
    return joined.selectExpr("*", *whitened).selectExpr(
        *joined.columns, f"{squares} AS distance"
    )


def chi_square_cdf(value: float, degrees: int) -> float:
    """The regularized lower incomplete gamma function, by its power series."""
    shape, half = degrees / 2, value / 2
    total = 0.0
    term = exp(shape * log(half) - half - lgamma(shape + 1))
    for n in count(1):
        total += term
        term *= half / (shape + n)
        if n > half and term < 1e-17:
            break
    return total


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The squared distance within which a normal point falls with this probability."""
    low, high = 0.0, 200.0 + 4 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, degrees) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _tril_index(row: int, column: int) -> int:
    """Where a lower triangle, stored row by row, keeps a cell."""
    return row * (row + 1) // 2 + column


def _tril_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimensions) for j in range(i + 1)]


def _moment_terms(dimensions: int) -> dict[str, str]:
    """What the means `m_i` and mean products `m_i_j` are taken of."""
    products = {
        f"m_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in _tril_indices(dimensions)
    }
    return {f"m_{i}": f"point[{i}]" for i in range(dimensions)} | products


def _initial_moments(drawn: DataFrame, dimensions: int) -> DataFrame:
    """For each `trial`, the moments of the fewest points that can span the space."""
    dealt = drawn.withColumn("trial", pmod("draw", lit(_TRIALS)))
    return (
        rank_rows(dealt, ["draw"], dimensions + 1, within=["cohort", "trial"])
        .groupBy("cohort", "trial")
        .agg(
            *(
                expr(f"avg({term}) AS {name}")
                for name, term in _moment_terms(dimensions).items()
            )
        )
        .withColumn("log_det", lit(None).cast("double"))
    )


def _support_moments(
    measured: DataFrame, dimensions: int, support: float, shells: int
) -> DataFrame:
    """The moments of the points nearest to each estimate.

    The shell in which the support runs out counts in part, so ties need no breaking.
    """
    terms = _moment_terms(dimensions)
    shell = expr(f"floor({shells} * log2(distance + 0.01)) AS shell")
    return (
        measured.groupBy("cohort", "trial", "log_det", shell)
        .agg(
            F.count("*").alias("n"),
            *(expr(f"sum({x}) AS {name}") for name, x in terms.items()),
        )
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY cohort, trial ORDER BY shell) - n AS nearer",
            "sum(n) OVER (PARTITION BY cohort, trial) AS total",
        )
        .selectExpr(
            "*",
            f"greatest({literal(support)} * total, (total + {dimensions + 1}) / 2) AS wanted",
            "least(1, (wanted - nearer) / n) AS share",
        )
        .filter("share > 0")
        .groupBy("cohort", "trial", "log_det")
        .agg(
            *(expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in terms)
        )
    )


def _estimate_covariance(
    moments: DataFrame, ridge: Sequence[float], support: float
) -> DataFrame:
    """The covariance's Cholesky factor, widened to make up for the tails that were left out."""
    dimensions = len(ridge)
    widening = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )

    def cholesky(i: int, j: int) -> str:
        rest = f"{literal(widening)} * (m_{i}_{j} - m_{i} * m_{j})" + "".join(
            f" - l_{i}_{k} * l_{j}_{k}" for k in range(j)
        )
        value = (
            f"sqrt({rest} + {literal(ridge[i] ** 2)})"
            if i == j
            else f"({rest}) / l_{j}_{j}"
        )
        return f"{value} AS l_{i}_{j}"

    log_det = f"2 * ({' + '.join(f'ln(l_{i}_{i})' for i in range(dimensions))})"
    return moments.selectExpr(
        "*", *(cholesky(i, j) for i, j in _tril_indices(dimensions))
    ).selectExpr(
        "cohort",
        "trial",
        f"array({', '.join(f'm_{i}' for i in range(dimensions))}) AS center",
        f"array({', '.join(f'l_{i}_{j}' for i, j in _tril_indices(dimensions))}) AS factor",
        f"abs(log_det - {log_det}) AS change",
        f"{log_det} AS log_det",
    )
