"""A Spark data source for WARC archives, with filter pushdown and lazy payload reads."""

import io
import operator
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewatch.llm.files import resolve_filesystem
from platewatch.llm.warc_records import Headers, read_headers, scan_records
from platewatch.shipping import register_pickle_by_value
from platewatch.sources.paths import StoragePath, require_input

# Optional manifest with one archive name per line. If present, only the listed archives are read.
MANIFEST = "warc.paths"

_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "content_type": "content-type",
}
_FILTERABLE_COLUMNS = {"file", "offset", "content_length", *_HEADER_COLUMNS}
_SCHEMA = (
    f"file string, offset long, {', '.join(f'{name} string' for name in _HEADER_COLUMNS)},"
    " content_length long, headers map<string, string>,"
    " http_status int, http_headers map<string, string>, payload binary"
)
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    datasource.StringStartsWith: lambda value, prefix: value.startswith(prefix),
    datasource.StringEndsWith: lambda value, suffix: value.endswith(suffix),
    datasource.StringContains: operator.contains,
}
_NULL_FILTERS = (datasource.IsNull, datasource.IsNotNull, datasource.EqualNullSafe)
_PARTITION_BYTES = 128 * 2**20
_BATCH_BYTES = 4 * 2**20


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", payloads: bool = True
) -> DataFrame:
    """Read records matching `where` from an archive or a folder of `.warc` and `.warc.gz` files.

    Filters on `file`, `offset`, `record_type`, `record_id`, `date`, `target_uri`, `refers_to`,
    `payload_digest`, `content_type` and `content_length` are pushed down and evaluated on the
    headers, so the content blocks of non-matching records are skipped. `headers` holds every field,
    keyed by lowercase name. HTTP messages are split into `http_status`, `http_headers` and the raw
    `payload`; any other block is returned whole as `payload`. If `payloads` is false, these three
    columns are null and no blocks are decoded.

    A folder with no archives returns no rows. A corrupt archive raises an error with its path.
    """
    register_pickle_by_value()
    require_input(spark, path, "WARC archive")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    records = spark.read.load(
        StoragePath(spark, path).uri(),
        format=WarcDataSource.name(),
        payloads=payloads,
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    # Spark 4.1 applies the last filters pushed into a loaded Python source to every query on it.
    # `inline` blocks pushdown of later filters, so the returned DataFrame is safe to reuse.
    return records.where(where).select(inline(array(struct("*"))))


class WarcDataSource(datasource.DataSource):
    """The `warc` data source, with options `payloads` and `minPartitions`. See `read_warc`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            to_arrow_schema(schema),
            self.options.get("payloads", "true").lower() == "true",
            int(self.options.get("minPartitions", 1)),
        )


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self, uri: str, schema: pa.Schema, payloads: bool, min_partitions: int
    ):
        self._uri = uri
        self._schema = schema
        self._payloads = payloads
        self._min_partitions = min_partitions
        self._conditions: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self._conditions = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> Sequence[datasource.InputPartition]:
        """Bin-pack archives into partitions, combining small files.

        Archives are not splittable because each record's offset depends on the previous record.
        """
        archives = sorted(
            self._archives(), key=lambda archive: (-archive.size, archive.path)
        )
        total_bytes = sum(archive.size for archive in archives)
        target_bytes = min(_PARTITION_BYTES, total_bytes / self._min_partitions)
        groups, group_bytes = [[]], 0
        for archive in archives:
            if groups[-1] and group_bytes + archive.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(archive.path)
            group_bytes += archive.size
        return [datasource.InputPartition(paths) for paths in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        to_batch = partial(pa.RecordBatch.from_pylist, schema=self._schema)
        rows, estimated_bytes = [], 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                estimated_bytes += 1000 + len(row.get("payload", b""))
                if estimated_bytes >= _BATCH_BYTES:
                    yield to_batch(rows)
                    rows, estimated_bytes = [], 0
        if rows:
            yield to_batch(rows)

    def _archives(self) -> list[fs.FileInfo]:
        filesystem, root = resolve_filesystem(self._uri)
        if (root_info := filesystem.get_file_info(root)).is_file:
            return [root_info]
        listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        info_by_path = {info.path: info for info in listing}
        if f"{root}/{MANIFEST}" in info_by_path:
            with filesystem.open_input_stream(f"{root}/{MANIFEST}") as manifest:
                return [
                    info_by_path[f"{root}/{name}"]
                    for name in manifest.read().decode().splitlines()
                ]
        is_archive = re.compile(r"[^._].*\.warc(\.gz)?").fullmatch
        return [
            info
            for info in info_by_path.values()
            if info.is_file and is_archive(info.base_name)
        ]

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = resolve_filesystem(self._uri)
        with io.BufferedReader(filesystem.open_input_file(path), 2**18) as file:
            try:
                for offset, headers, read_block in scan_records(file):
                    row = {
                        name: headers.get(field)
                        for name, field in _HEADER_COLUMNS.items()
                    }
                    row |= {"file": path, "offset": offset, "headers": headers}
                    row["content_length"] = int(headers["content-length"])
                    if all(
                        _evaluate_filter(condition, row)
                        for condition in self._conditions
                    ):
                        yield (
                            row | _parse_content(headers, read_block)
                            if self._payloads
                            else row
                        )
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def _parse_content(headers: Headers, read_block: Callable[[], bytes]) -> dict:
    block = read_block()
    if not headers.get("content-type", "").startswith("application/http"):
        return {"payload": block}
    message = io.BytesIO(block)
    first_line, http_headers = read_headers(message)
    status_match = re.match(r"HTTP/\S+ +([0-9]{3})", first_line)
    return {
        "http_status": status_match and int(status_match[1]),
        "http_headers": http_headers,
        "payload": message.read(),
    }


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(condition, (*_COMPARISONS, *_NULL_FILTERS))
    return is_supported and condition.attribute[0] in _FILTERABLE_COLUMNS


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where comparing with null returns None."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    match condition:
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe():
            return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
