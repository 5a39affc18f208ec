"""Record boundary detection for CSV lines read in parallel.

A newline inside a quoted field does not end a record, and a task cannot tell whether its first
line starts inside one. Each line therefore gets two flags, giving its ending quote state for each
possible starting state. Running aggregates over these flags resolve the actual state.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from platewatch.functions.sql import literal
from platewatch.operators.joins import lookup_join
from platewatch.operators.ordered import PrecedingAggregate, GroupTotal, scan
from platewatch.sources.scratch import materialize

# Only a leading quote opens a quoted field; elsewhere, as in `12" pizza`, it is a literal.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = literal(
    rf'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'
)
_LINE_ORDER = ("block", "id")


def split_headers_and_records(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines from Spark's text source into `(file, header)` and `(file, record)` DataFrames.

    Blank lines before the header are skipped. Carriage returns are preserved.
    """
    # IDs follow line order within a block. Materialize them so they are stable across passes.
    numbered_df = materialize(
        lines_df.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS id",
            f"""int(contains(value, '"') AND value RLIKE {_ENDS_IN_QUOTES_PATTERN}) AS opens""",
            f"""int(NOT contains(value, '"') OR concat('"', value) RLIKE {_ENDS_IN_QUOTES_PATTERN})"""
            " AS stays_open",
            r"int(value NOT IN ('', '\r')) AS is_filled",
            "value",
        ),
        "lines",
    )
    flags_df = numbered_df.drop("value").withColumn("file", xxhash64("file"))
    fragments_df = materialize(
        _find_record_fragments(flags_df).select("id", "record_no"), "pieces"
    )
    tagged_df = lookup_join(numbered_df, fragments_df, "id", spread_by="id")

    def concat_fragments(condition: str) -> DataFrame:
        ordered_lines = sort_array(collect_list(struct(*_LINE_ORDER, "value")))["value"]
        grouped = tagged_df.filter(condition).groupBy("file", "record_no")
        return grouped.agg(array_join(ordered_lines, "\n")).drop("record_no")

    single_line_df = tagged_df.filter("record_no IS NULL").selectExpr(
        "file", "value AS record"
    )
    return concat_fragments("record_no = 1").toDF(
        "file", "header"
    ), single_line_df.union(concat_fragments("record_no > 1"))


def _find_record_fragments(lines_df: DataFrame) -> DataFrame:
    """Return the lines of each file's header (record 1) and of its multiline records."""
    aggregates = {
        "filled": GroupTotal("is_filled", so_far=True),
        "opened": GroupTotal("opens", so_far=True),
    }
    running_counts_df = materialize(
        scan(lines_df, ["file"], _LINE_ORDER, aggregates), "counted"
    )
    # A line whose ending quote state is independent of its starting state resets the state. After
    # that, each line that opens a quoted field toggles it.
    opens_before_reset = PrecedingAggregate(
        "max", "if(opens = stays_open, opened - opens, NULL)"
    )
    fragments_df = (
        scan(running_counts_df, ["file"], _LINE_ORDER, {"settled": opens_before_reset})
        .withColumn(
            "starts_record", expr("(opened - opens - coalesce(settled, 0)) % 2 = 0")
        )
        .filter("filled * is_filled = 1 OR opens = 1 OR NOT starts_record")
    )
    record_no = GroupTotal("int(starts_record)", so_far=True)
    return scan(
        materialize(fragments_df, "parts"),
        ["file"],
        _LINE_ORDER,
        {"record_no": record_no},
    )
