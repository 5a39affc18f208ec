"""Safe rendering of Python values and names as Spark SQL text."""

from collections.abc import Iterable
from datetime import date

Value = str | int | float | date | None


def literal(value: Value) -> str:
    """Render a value as a literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, date):
        return f"DATE'{value:%Y-%m-%d}'"
    return str(value)


def literals(values: Iterable[Value]) -> str:
    """Render values as a comma-separated list of literals."""
    return ", ".join(map(literal, values))


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable[Value]) -> str:
    """Build a SQL predicate that checks whether `value` is in `choices`."""
    return f"{value} IN ({literals(choices) or 'NULL'})"


def contains_any(text: str, keywords: Iterable[str]) -> str:
    """Build a SQL predicate that checks whether `text` contains any of the keywords."""
    return (
        "("
        + " OR ".join(f"contains({text}, {literal(keyword)})" for keyword in keywords)
        + ")"
    )
