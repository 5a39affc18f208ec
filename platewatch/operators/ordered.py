"""Skew-tolerant window measures over ordered groups of any size.

A standard window sends each group to one task, which fails once a group holds a large share of
the table. `scan` splits such skewed groups into consecutive segments instead:

1. Sample the rows to choose segment boundaries. These affect load balance, never the result.
2. Evaluate the window over each segment independently.
3. Aggregate each segment of a skewed group into one summary row. A window over these summaries
   computes the carry values each segment needs from the others, which are broadcast-joined back.

If no group is skewed, only step 2 applies. Either way the table is shuffled and sorted once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Literal

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr, struct

from platewatch.functions.sql import is_in, literal
from platewatch.session import SEGMENT_ROWS, compute_num_partitions
from platewatch.sources.scratch import checkpoint

# Approximate limit on segment boundaries per table; the segment size grows to stay within it. This
# bounds the size of the sample, the boundary list and the broadcast carry table.
MAX_CUTS = 32_768
_SAMPLES_PER_SEGMENT = 16
# A group that would not fill this many segments is not worth splitting.
_FEWEST_SEGMENTS = 4
_EARLIER_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ROWS_SO_FAR = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


@dataclass(frozen=True)
class WindowClause:
    """A window specification that renders as a SQL `OVER` clause."""

    keys: Sequence[str]
    order: Sequence[str] = ()
    frame: str = ""

    def __str__(self) -> str:
        partition_by = f"PARTITION BY {', '.join(self.keys)}" if self.keys else ""
        order_by = f"ORDER BY {', '.join(self.order)}" if self.order else ""
        return f"OVER ({partition_by} {order_by} {self.frame})"

    @property
    def earlier(self) -> WindowClause:
        return WindowClause(self.keys, self.order, _EARLIER_ROWS)


class WindowMeasure(ABC):
    """A window measure that can be computed per segment and merged. All methods return SQL.

    Row expressions can reference `_index`, the zero-based position within the segment. Segment
    expressions can reference `_offset`, the number of preceding rows in the group, and `_first`
    and `_last`, the sort keys of the segment's first and last rows.
    """

    # If False, segments are summarized by partial aggregation, without shuffling or sorting rows.
    summary_needs_order: ClassVar[bool] = True

    @abstractmethod
    def local(self, rows: WindowClause) -> str:
        """Compute the measure within a single segment."""

    @abstractmethod
    def summary(self, local_col: str) -> str:
        """Aggregate a segment's rows. The expression can also reference `_index_from_end`."""

    @abstractmethod
    def carry(self, summary_col: str, segment_window: WindowClause) -> str:
        """Compute a segment's carry value from the summaries of the other segments."""

    @abstractmethod
    def merge(self, local_col: str, carry_col: str) -> str:
        """Compute the measure over the whole group. `carry_col` is null for unsplit groups."""


@dataclass(frozen=True)
class RowIndex(WindowMeasure):
    """The zero-based row index within the group."""

    summary_needs_order = False

    def local(self, rows: WindowClause) -> str:
        return "bigint(_index)"

    def summary(self, local_col: str) -> str:
        return "count(*)"

    def carry(self, summary_col: str, segment_window: WindowClause) -> str:
        return f"sum({summary_col}) {segment_window.earlier}"

    def merge(self, local_col: str, carry_col: str) -> str:
        return f"{local_col} + coalesce({carry_col}, 0)"


@dataclass(frozen=True)
class PrecedingAggregate(WindowMeasure):
    """The sum, min or max of the non-null values in preceding rows; null if there are none."""

    aggregate: Literal["sum", "min", "max"]
    value: str

    def local(self, rows: WindowClause) -> str:
        return f"{self.aggregate}({self.value}) {rows.earlier}"

    def summary(self, local_col: str) -> str:
        return f"{self.aggregate}({self.value})"

    def carry(self, summary_col: str, segment_window: WindowClause) -> str:
        return f"{self.aggregate}({summary_col}) {segment_window.earlier}"

    def merge(self, local_col: str, carry_col: str) -> str:
        return {
            "sum": f"coalesce({local_col} + {carry_col}, {local_col}, {carry_col})",
            "min": f"least({local_col}, {carry_col})",
            "max": f"greatest({local_col}, {carry_col})",
        }[self.aggregate]


@dataclass(frozen=True)
class Lag(WindowMeasure):
    """The value one or two rows before the current row, including nulls.

    Only a group's last segment can have fewer than two rows, so the value is always in the
    current or the previous segment.
    """

    value: str
    back: Literal[1, 2] = 1

    def local(self, rows: WindowClause) -> str:
        return f"lag({self.value}, {self.back}) {rows}"

    def summary(self, local_col: str) -> str:
        tail_exprs = (
            f"max(if(_index_from_end = {offset}, {self.value}, NULL))"
            for offset in reversed(range(self.back))
        )
        return f"array({', '.join(tail_exprs)})"

    def carry(self, summary_col: str, segment_window: WindowClause) -> str:
        return f"lag({summary_col}) {segment_window}"

    def merge(self, local_col: str, carry_col: str) -> str:
        return f"if(_index < {self.back}, get({carry_col}, _index), {local_col})"


@dataclass(frozen=True)
class Streak(WindowMeasure):
    """The number of consecutive rows that meet a condition, ending at the previous row."""

    condition: str

    def local(self, rows: WindowClause) -> str:
        return f"bigint(_index - 1 - coalesce({self._last_break} {rows.earlier}, -1))"

    def summary(self, local_col: str) -> str:
        return self._last_break

    def carry(self, summary_col: str, segment_window: WindowClause) -> str:
        return f"_offset - 1 - coalesce(max(_offset + {summary_col}) {segment_window.earlier}, -1)"

    def merge(self, local_col: str, carry_col: str) -> str:
        return f"{local_col} + if({local_col} = _index, coalesce({carry_col}, 0), 0)"

    @property
    def _last_break(self) -> str:
        return f"max(if({self.condition}, NULL, _index))"


@dataclass(frozen=True)
class GroupTotal(WindowMeasure):
    """The sum of a non-null value over the group's rows that match the current row on `peers`.

    `peers` must be a prefix of the sort columns; if empty, the sum covers the whole group. With
    `so_far`, it is a running total up to and including the current row.
    """

    value: str
    peers: Sequence[str] = ()
    so_far: bool = False

    def local(self, rows: WindowClause) -> str:
        keys = [*rows.keys, *self.peers]
        if self.so_far:
            return f"sum({self.value}) {WindowClause(keys, rows.order[len(self.peers) :], _ROWS_SO_FAR)}"
        return f"sum({self.value}) {WindowClause(keys)}"

    def summary(self, local_col: str) -> str:
        return f"struct(min_by({local_col}, _index) AS _first, max_by({local_col}, _index) AS _last)"

    def carry(self, summary_col: str, segment_window: WindowClause) -> str:
        def build_adjacent_carry(edge: str, direction: str) -> str:
            """Build SQL for the adjacent segment's nearest sort key and cumulative peer total."""
            order = [f"_segment {direction}"]
            peer_window = WindowClause(
                [*segment_window.keys, *(f"{edge}.{peer}" for peer in self.peers)],
                order,
            )
            total = f"sum({summary_col}.{edge}) {peer_window}"
            return f"lag(struct({edge} AS edge, {total} AS total)) {WindowClause(segment_window.keys, order)}"

        return f"array({build_adjacent_carry('_last', 'ASC')}, {build_adjacent_carry('_first', 'DESC')})"

    def merge(self, local_col: str, carry_col: str) -> str:
        def build_peer_total(side: str) -> str:
            peers_match = (
                " AND ".join(f"{side}.edge.{peer} <=> {peer}" for peer in self.peers)
                or "true"
            )
            return f"if({peers_match}, coalesce({side}.total, 0), 0)"

        preceding = build_peer_total(f"{carry_col}[0]")
        following = build_peer_total(f"{carry_col}[1]")
        return (
            f"{local_col} + {preceding}"
            if self.so_far
            else f"{local_col} + {preceding} + {following}"
        )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    task_rows: int = 2_000_000,
) -> DataFrame:
    """Add a column per measure, partitioned by `keys` and sorted ascending by `order`.

    The sort key must be unique within each group; nulls sort first. Without keys the table is one
    group. The input is read more than once, so materialize it first if it is expensive to compute.
    Each task sorts at most about `task_rows` rows; lower it for wide rows to avoid disk spill.
    """
    rows = rows.drop(*(name for name in measures if name in rows.columns))
    row_count = rows.count()
    segment_rows = max(
        2, SEGMENT_ROWS.get(rows.sparkSession), row_count // MAX_CUTS + 1
    )
    num_partitions = compute_num_partitions(
        rows.sparkSession, row_count, segment_rows, task_rows
    )
    is_small = row_count < _FEWEST_SEGMENTS * segment_rows
    boundaries = (
        [] if is_small else _find_segment_boundaries(rows, keys, order, segment_rows)
    )
    if not boundaries:
        return _add_local_measures(
            rows, WindowClause(keys, order), measures, num_partitions
        ).drop("_index")

    is_skewed = is_in(
        _group_hash(keys), sorted({boundary.group_hash for boundary in boundaries})
    )
    segmented_df = _add_segments(rows, [*keys, *order], boundaries, is_skewed)
    window = WindowClause([*keys, "_segment"], order)
    carry_df = _compute_segment_carries(
        segmented_df.filter(is_skewed), keys, order, measures, num_partitions
    )
    merged_cols = {
        name: expr(measure.merge(name, f"_carry_{name}"))
        for name, measure in measures.items()
    }
    return (
        _add_local_measures(segmented_df, window, measures, num_partitions)
        .withColumn("_segment_key", struct(*window.keys))
        .join(broadcast(carry_df), "_segment_key", "left")
        .withColumns(merged_cols)
        .drop("_segment", "_index", *carry_df.columns)
    )


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys) or 0})"


def _find_segment_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], segment_rows: int
) -> list[Row]:
    """Return the sorted, inclusive segment upper bounds: every nth sampled row per skewed group."""
    stride = min(_SAMPLES_PER_SEGMENT, segment_rows)
    sort_key = ", ".join([*keys, *order])
    return (
        rows.filter(f"pmod(xxhash64({sort_key}), {segment_rows}) < {stride}")
        .selectExpr(
            f"struct({sort_key}) AS place",
            f"{_group_hash(keys)} AS group_hash",
            f"row_number() {WindowClause(keys, order)} AS sample_no",
            f"count(*) {WindowClause(keys)} AS samples",
        )
        .filter(f"sample_no % {stride} = 0 AND samples >= {_FEWEST_SEGMENTS * stride}")
        .orderBy("place")
        .selectExpr("to_json(place) AS place", "group_hash")
        .collect()
    )


def _add_segments(
    rows: DataFrame, sort_cols: Sequence[str], boundaries: list[Row], is_skewed: str
) -> DataFrame:
    """Add `_segment`: the number of boundaries before a row, or null for unsplit groups.

    Uses a binary search in which each projection compares against one boundary and yields one bit.
    """
    rows = rows.selectExpr(
        "*",
        f"struct({', '.join(sort_cols)}) AS _place",
        f"if({is_skewed}, 0, NULL) AS _segment",
    )
    sort_key_type = rows.schema["_place"].dataType.simpleString()
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots_json = (
            "["
            + ",".join(
                boundary.place for boundary in boundaries[2**bit - 1 :: 2 ** (bit + 1)]
            )
            + "]"
        )
        pivot = f"get(from_json({literal(pivots_json)}, 'array<{sort_key_type}>'), _segment)"
        rows = rows.withColumn(
            "_segment", expr(f"2 * _segment + if({pivot} < _place, 1, 0)")
        )
    return rows.drop("_place")


def _add_local_measures(
    rows: DataFrame,
    window: WindowClause,
    measures: Mapping[str, WindowMeasure],
    num_partitions: int,
) -> DataFrame:
    if window.keys:
        rows = rows.repartition(num_partitions, *window.keys)
    indexed_df = rows.selectExpr("*", f"row_number() {window} - 1 AS _index")
    return indexed_df.selectExpr(
        "*",
        *(f"{measure.local(window)} AS {name}" for name, measure in measures.items()),
    )


def _compute_segment_carries(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    num_partitions: int,
) -> DataFrame:
    """Return one row of carry values per segment of a skewed group (at most two per boundary)."""
    segment_key = [*keys, "_segment"]
    segment_window = WindowClause(keys, ["_segment"])
    edge_aggs = []
    if any(measure.summary_needs_order for measure in measures.values()):
        rows = _add_local_measures(
            rows, WindowClause(segment_key, order), measures, num_partitions
        )
        rows = rows.selectExpr(
            "*", f"max(_index) {WindowClause(segment_key)} - _index AS _index_from_end"
        )
        sort_key = f"struct({', '.join(order)})"
        edge_aggs = [
            expr(f"min({sort_key}) AS _first"),
            expr(f"max({sort_key}) AS _last"),
        ]
    summary_df = (
        rows.groupBy(*segment_key)
        .agg(
            expr("count(*) AS _size"),
            *edge_aggs,
            *(
                expr(f"{measure.summary(name)} AS {name}")
                for name, measure in measures.items()
            ),
        )
        .selectExpr("*", f"coalesce(sum(_size) {segment_window.earlier}, 0) AS _offset")
    )
    carry_exprs = (
        f"{measure.carry(name, segment_window)} AS _carry_{name}"
        for name, measure in measures.items()
    )
    return checkpoint(
        summary_df.selectExpr(
            f"struct({', '.join(segment_key)}) AS _segment_key", *carry_exprs
        )
    )
