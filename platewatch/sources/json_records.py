"""Reading and parsing of JSON records from the open-data API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    inline_outer,
    lit,
    sha2,
    struct,
)

from platewatch.schema import RAW_RECORD_SCHEMA
from platewatch.sources.paths import require_input

_SCHEMA_WITH_SENTINEL = f"array<struct<{RAW_RECORD_SCHEMA}, _seal: string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files into a `payload` column."""
    require_input(spark, path, "JSON records")
    return spark.read.text(path).toDF("payload")


def parse_payloads(df: DataFrame) -> DataFrame:
    """Replace `payload` with its parsed string fields and an `is_record` flag.

    `is_record` is false unless the payload is exactly one complete JSON object. Unknown keys
    are ignored and missing ones are null. Supports batch and streaming DataFrames.
    """
    # `from_json` ignores trailing content, so wrap the payload in an array followed by a sentinel.
    # The sentinel holds the payload's hash, which the payload itself cannot contain. Finding it at
    # index 1 proves that the payload was a single value and did not close the array early.
    digest = sha2("payload", 256)
    wrapped_json = concat(lit("["), "payload", lit(',{"_seal":"'), digest, lit('"}]'))
    parsed = struct(
        from_json(wrapped_json, _SCHEMA_WITH_SENTINEL, _STRICT_JSON_OPTIONS), digest
    )
    other_cols = [name for name in df.columns if name != "payload"]
    # `inline` blocks predicate pushdown, which would duplicate the `from_json` call.
    parsed_df = df.select(
        *other_cols, inline_outer(array(parsed)).alias("parsed", "seal")
    )
    validated_df = parsed_df.withColumn("record", get("parsed", 0)).withColumn(
        "is_record",
        expr("(get(parsed, 1)._seal = seal AND record IS NOT NULL) IS TRUE"),
    )
    return validated_df.select(*other_cols, "is_record", "record.*").drop("_seal")
