"""I/O for CSV files with headers: raw export ingestion, and reading and writing typed tables."""

import csv
import logging
from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv
from pyspark.sql.types import StructType

from platewatch import presets
from platewatch.functions.sql import literals, quoted
from platewatch.operators.joins import lookup_join
from platewatch.schema import ABSENT_FIELDS, OPTIONAL_FIELDS, RECORD_FIELDS, column_name
from platewatch.sources.csv_lines import split_headers_and_records
from platewatch.sources.paths import MissingInputError, require_input
from platewatch.sources.replacement import StagedOverwrite
from platewatch.sources.scratch import materialize

log = logging.getLogger(__name__)

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keeps each output file small enough for a single task to read.
ROWS_PER_FILE = 500_000
# With this many distinct first lines, the files are assumed to have no headers.
_MAX_COLUMNS = 10_000


def write_text_files(df: DataFrame, column: str, output_dir: str) -> None:
    """Write each value of a string column to a separate file."""
    df.select(column).write.option("maxRecordsPerFile", 1).text(output_dir)


def read_export(
    spark: SparkSession, path: str, optional_fields: Sequence[str] = OPTIONAL_FIELDS
) -> DataFrame:
    """Read raw CSV exports as string columns, using each file's header and size-based splits.

    Records end with LF, or with CRLF if the header does. Blank lines are skipped. Empty fields,
    fields missing from truncated records and `optional_fields` missing from a file are null. If
    files differ in any other field, the `absent_fields` column lists the fields missing from each
    row's source file, and cleaning skips the rules for those fields. Logs a warning for each file
    that is missing a required column.
    """
    require_input(spark, path, "CSV export")
    lines_df = spark.read.text(path, lineSep="\n")
    if not lines_df.inputFiles():
        raise MissingInputError(f"No CSV export found at {path}: it holds no files")
    files_df, records_df = split_headers_and_records(lines_df)
    files_df = materialize(files_df, "headers")
    distinct_headers_df = files_df.select("header").distinct().sort("header")
    headers = [row.header for row in distinct_headers_df.take(_MAX_COLUMNS)]
    if len(headers) == _MAX_COLUMNS:
        raise ValueError(
            f"The files at {path} start in {_MAX_COLUMNS} ways, so they have no headers"
        )
    layouts = [_parse_column_names(header) for header in headers] or [
        list(RECORD_FIELDS)
    ]
    columns = list(
        dict.fromkeys(chain(max(layouts, key=len), *layouts, optional_fields))
    )
    files_df = files_df.selectExpr(
        "file",
        f"int(array_position(array({literals(headers)}), header)) - 1 AS layout",
        r"endswith(header, '\r') AS is_crlf",
    )
    _warn_of_missing_columns(files_df, layouts)

    def build_column_expr(name: str) -> str:
        positions = (layout.index(name) if name in layout else -1 for layout in layouts)
        return f"get(cells, array({literals(positions)})[layout]) AS {quoted(name)}"

    select_exprs = [build_column_expr(name) for name in columns]
    absent = [sorted(set(columns) - {*layout, *optional_fields}) for layout in layouts]
    if any(absent):
        select_exprs.append(
            f"array({literals(map(','.join, absent))})[layout] AS {ABSENT_FIELDS}"
        )
    positional_schema = ", ".join(
        f"c{index} string" for index in range(max(map(len, layouts)))
    )
    strip_cr_sql = r"if(is_crlf AND endswith(record, '\r'), left(record, length(record) - 1), record)"
    return (
        lookup_join(records_df, files_df, "file", "inner", spread_by="record")
        .withColumn("record", expr(strip_cr_sql))
        .filter("record != ''")
        .select("layout", from_csv("record", positional_schema, DIALECT).alias("cells"))
        # `explode` blocks predicate pushdown, which would duplicate the `from_csv` call.
        .selectExpr("layout", "explode_outer(array(array(cells.*))) AS cells")
        .selectExpr(*select_exprs)
    )


def write_csv(df: DataFrame, output_dir: str, compress: bool = False) -> None:
    """Overwrite a directory with optionally gzipped CSV files, keeping each partition's order."""
    codec = "gzip" if compress else "none"
    writer = df.write.options(maxRecordsPerFile=ROWS_PER_FILE, compression=codec)
    with StagedOverwrite(df.sparkSession) as overwrite:
        overwrite.write_with(partial(writer.csv, header=True, **DIALECT), output_dir)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read `write_csv` output with the given schema. Empty strings are read as null."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
        **DIALECT,
    )


def _parse_column_names(header: str) -> list[str]:
    """Parse a header into column names, suffixing empty or duplicate names with their position."""
    names = []
    for position, raw_name in enumerate(
        next(csv.reader([header.replace("\r", "")]), []), 1
    ):
        name = column_name(raw_name)
        names.append(name if name and name not in names else f"{name}_{position}")
    return names or ["_1"]


def _warn_of_missing_columns(
    files_df: DataFrame, layouts: Sequence[Sequence[str]]
) -> None:
    missing = [
        [name for name in presets.REQUIRED_COLUMNS if name not in cols]
        for cols in layouts
    ]
    if incomplete_layouts := [index for index, names in enumerate(missing) if names]:
        for row in files_df.filter(
            col("layout").isin(incomplete_layouts)
        ).toLocalIterator():
            log.warning(
                "%s lacks required columns: %s",
                row.file,
                ", ".join(missing[row.layout]),
            )
