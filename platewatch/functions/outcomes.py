"""Failure labels, grades, predictions and risk levels."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch import presets
from platewatch.functions.basic import bucketize, flag
from platewatch.functions.sql import is_in, literal

IS_CRITICAL = f"critical_flag = {literal(presets.CRITICAL_FLAG)}"


def failure_label(
    columns: Collection[str],
    failing_score: float = presets.FAILING_SCORE,
    failing_grades: Sequence[str] = presets.FAILING_GRADES,
) -> Column:
    """Return 1 for a failing score, a critical violation or a failing grade, else 0.

    Null values and columns missing from `columns` do not count as failures.
    """
    conditions = {
        "score": f"nanvl(score, NULL) >= {literal(failing_score)}",
        "critical_flag": IS_CRITICAL,
        "grade": is_in("grade", failing_grades),
    }
    return flag(
        " OR ".join(expr for name, expr in conditions.items() if name in columns)
        or "false"
    )


def grade_from_score(
    score: str, limits: Mapping[str, float] = presets.GRADE_LIMITS
) -> Column:
    """Map a score to its letter grade; return null for a null or NaN score."""
    cases = " ".join(
        f"WHEN {score} <= {literal(limit)} THEN {literal(grade)}"
        for grade, limit in limits.items()
    )
    fallback_case = (
        f"WHEN nanvl({score}, NULL) IS NOT NULL THEN {literal(presets.LOWEST_GRADE)}"
    )
    return F.expr(f"CASE {cases} {fallback_case} END")


def prediction(probability: str = "probability") -> Column:
    """Return 1 if the failure probability exceeds the decision threshold, else 0."""
    return flag(f"{probability} > {literal(presets.DECISION_THRESHOLD)}")


def risk_level(
    risk: str, levels: Sequence[presets.RiskLevel] = presets.RISK_LEVELS
) -> Column:
    """Map a failure rate or probability to the name of its risk level."""
    return bucketize(risk, {level.name: level.floor for level in levels})


def risk_display(
    risk: str, levels: Sequence[presets.RiskLevel] = presets.RISK_LEVELS
) -> dict[str, Column]:
    """Return the risk level with its display colour, icon and advice."""
    return {
        "risk_level": risk_level(risk, levels),
        "colour": bucketize(risk, {level.colour: level.floor for level in levels}),
        "icon": bucketize(risk, {level.icon: level.floor for level in levels}),
        "advice": bucketize(risk, {level.advice: level.floor for level in levels}),
    }


def map_colour(rate: str, colours: Mapping[str, float] = presets.MAP_COLOURS) -> Column:
    """Return the map marker colour for a failure rate."""
    return bucketize(rate, colours)
