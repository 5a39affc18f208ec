"""Point-in-time window measures over versioned rows, evaluated as of each new row's `valid_from`.

Joining every new row to the rest of its group would be quadratic, so time is indexed with a segment
tree. A row is assigned to the few nodes that exactly cover its validity interval, and a timestamp
falls under exactly one node per level. The path from its leaf to the root therefore holds each row
valid at that time exactly once. One `ordered.scan` over all nodes computes partial aggregates,
which are then merged. A row that never changes is stored once, at the root.

Each group has its own tree, with a leaf for each timestamp at which it changes. The cost of a new
row therefore depends only on its group's changes, and most trees have just one or two levels.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from platewatch.operators.ordered import (
    PrecedingAggregate,
    WindowMeasure,
    RowIndex,
    Lag,
    Streak,
    GroupTotal,
    scan,
)
from platewatch.sources.scratch import checkpoint, materialize


def scan_as_of(
    versions: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Compute the `ordered.scan` measures for each new row as of the time it became valid.

    A row is valid over the integer interval [`valid_from`, `valid_to`); null means unbounded.
    Only new rows are returned: those with a non-null `valid_from`, which must be unique.
    Every `valid_to` must match some row's `valid_from`. The input is read repeatedly, so
    materialize it first.
    """
    place = f"struct({', '.join(order_by)})"
    new_rows_df = versions.filter("valid_from IS NOT NULL")
    input_exprs = (
        f"{_measure_input(measure, place)} AS _of_{name}"
        for name, measure in measures.items()
    )
    tree = _SegmentTree(
        versions.selectExpr(
            *keys, "valid_from", "valid_to", f"{place} AS _place", *input_exprs
        ),
        keys,
        order_by,
    )
    partials = {
        f"_seen_{name}": _partial_measure(measure, f"_of_{name}")
        for name, measure in measures.items()
    }
    first_probes = tree.arrivals.selectExpr(
        *keys, "_place", "valid_from", "_leaf", "'' AS _asked"
    )
    first_lookup = materialize(tree.look_back(first_probes, partials), "seen")
    joined_df = new_rows_df.join(
        first_lookup.drop(*keys, "_leaf", "_asked"), "valid_from"
    )

    # These measures need a second lookup, starting from the row found by the first.
    if two_pass_names := [
        name for name, measure in measures.items() if _needs_second_lookup(measure)
    ]:
        stack_args = ", ".join(
            f"'{name}', _seen_{name}.place" for name in two_pass_names
        )
        second_probes = first_lookup.selectExpr(
            *keys,
            "valid_from",
            "_leaf",
            f"stack({len(two_pass_names)}, {stack_args}) AS (_asked, _place)",
        )
        second_lookup = tree.look_back(
            second_probes.filter("_place IS NOT NULL"), partials
        ).groupBy("valid_from")
        pivot_exprs = (
            f"max(if(_asked = '{name}', struct(_before, _seen_{name}), NULL)) AS _then_{name}"
            for name in two_pass_names
        )
        joined_df = joined_df.join(
            second_lookup.agg(*map(expr, pivot_exprs)), "valid_from", "left"
        )
    return joined_df.selectExpr(
        *(name for name in versions.columns if name not in measures),
        *(
            f"{_measure_result(measure, name)} AS {name}"
            for name, measure in measures.items()
        ),
    )


class _SegmentTree:
    """Row versions indexed by validity interval. The root is node 1; n has children 2n and 2n + 1."""

    def __init__(
        self, versions: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ):
        self._keys, self._order = keys, order_by
        is_constant = expr("valid_from IS NULL AND valid_to IS NULL")
        intervals_df = materialize(
            _with_validity_intervals(versions.filter(~is_constant), keys), "lifetimes"
        )
        self.arrivals = intervals_df.filter("valid_from IS NOT NULL")

        # At each level, include a boundary node if its sibling lies outside the validity interval.
        low = "(shiftright(_leaf - 1, level) + 1)"
        high = "shiftright(_end, level)"
        boundary_nodes = f"array(if({low} % 2 = 1, {low}, NULL), if({high} % 2 = 1, {high} - 1, NULL))"
        nodes_by_level = f"transform({_levels('_leaves')}, level -> if({low} < {high}, {boundary_nodes}, array()))"
        covering_nodes = f"filter(flatten({nodes_by_level}), node -> node IS NOT NULL)"
        data_cols = versions.drop("valid_from", "valid_to").columns
        self._filed = (
            intervals_df.selectExpr(*data_cols, f"explode({covering_nodes}) AS _node")
            .unionByName(
                versions.filter(is_constant).selectExpr(*data_cols, "1L AS _node")
            )
            .withColumn("_is_row", lit(1))
        )

    def look_back(
        self, probes: DataFrame, partials: Mapping[str, PrecedingAggregate | GroupTotal]
    ) -> DataFrame:
        """Evaluate `partials` just before each probe's sort key `_place`, as of its `valid_from`.

        Also add `_before`, the number of preceding rows.
        """
        partials = {**partials, "_before": PrecedingAggregate("sum", "_is_row")}
        path_to_root = (
            f"transform({_levels('_leaf')}, level -> shiftright(_leaf, level))"
        )
        exploded_probes = probes.selectExpr(
            "*", f"explode({path_to_root}) AS _node", "0 AS _is_row"
        )
        combined_df = self._filed.unionByName(exploded_probes, allowMissingColumns=True)
        combined_df = combined_df.selectExpr("* EXCEPT (_place)", "_place.*")
        order_by = [*self._order, "_is_row", "valid_from", "_asked"]
        merge_exprs = (
            expr(
                f"{measure.aggregate if isinstance(measure, PrecedingAggregate) else 'sum'}({name}) AS {name}"
            )
            for name, measure in partials.items()
        )
        partials_df = scan(
            combined_df, [*self._keys, "_node"], order_by, partials
        ).filter("_is_row = 0")
        return partials_df.groupBy(*self._keys, "valid_from", "_leaf", "_asked").agg(
            *merge_exprs
        )


def _with_validity_intervals(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group's leaf count `_leaves` and each row's validity interval [`_leaf`, `_end`)."""

    def build_join_key(time_expr: str) -> str:
        return f"struct({', '.join([*keys, f'{time_expr} AS _time'])})"

    endpoints_df = changes_df.selectExpr(
        *keys, "explode(array(valid_from, valid_to)) AS _time"
    )
    timestamps_df = checkpoint(endpoints_df.filter("_time IS NOT NULL").distinct())
    indexed_df = scan(
        timestamps_df,
        keys,
        ["_time"],
        {"_number": RowIndex(), "_count": GroupTotal("1")},
    )
    leaf_count = "if(_count > 1, shiftleft(1L, length(bin(_count - 1))), 1L)"
    lookup_df = checkpoint(
        indexed_df.selectExpr(build_join_key("_time"), "_number", leaf_count)
    )
    return (
        changes_df.selectExpr(
            "*",
            f"{build_join_key('nvl(valid_from, valid_to)')} AS _from",
            f"{build_join_key('nvl(valid_to, valid_from)')} AS _to",
        )
        .join(lookup_df.toDF("_from", "_from_no", "_leaves").hint("merge"), "_from")
        .join(
            lookup_df.toDF("_to", "_to_no", "_leaves").hint("merge"), ["_to", "_leaves"]
        )
        .selectExpr(
            *changes_df.columns,
            "_leaves",
            "_leaves + if(valid_from IS NULL, 0, _from_no) AS _leaf",
            "_leaves + if(valid_to IS NULL, _leaves, _to_no) AS _end",
        )
    )


def _levels(leaf: str) -> str:
    """Return SQL for the sequence of levels from a leaf (level 0) up to the root."""
    return f"sequence(0, length(bin({leaf})) - 1)"


def _measure_input(measure: WindowMeasure, place: str) -> str:
    """Return SQL for a row's input to a measure. `place` is the row's sort key expression."""
    match measure:
        case RowIndex():
            return "1"
        case Lag(value):
            return f"struct({place} AS place, {value} AS value)"
        case Streak(condition):
            return f"if({condition}, NULL, struct({place} AS place))"
    return measure.value


def _partial_measure(
    measure: WindowMeasure, value: str
) -> PrecedingAggregate | GroupTotal:
    """Return the per-node partial aggregate over `value`, which is null for probe rows."""
    match measure:
        case GroupTotal(_, peers, cumulative):
            return GroupTotal(f"nvl({value}, 0)", peers, cumulative)
        case PrecedingAggregate(aggregate):
            return PrecedingAggregate(aggregate, value)
    return PrecedingAggregate("sum" if isinstance(measure, RowIndex) else "max", value)


def _needs_second_lookup(measure: WindowMeasure) -> bool:
    return isinstance(measure, Streak) or (
        isinstance(measure, Lag) and measure.back == 2
    )


def _measure_result(measure: WindowMeasure, name: str) -> str:
    first_lookup = f"_seen_{name}"
    second_lookup = f"_then_{name}"
    match measure:
        case RowIndex():
            return f"nvl({first_lookup}, 0)"
        case Lag(_, offset):
            return (
                f"{first_lookup}.value"
                if offset == 1
                else f"{second_lookup}.{first_lookup}.value"
            )
        case Streak():
            return f"nvl(_before, 0) - if({first_lookup} IS NULL, 0, nvl({second_lookup}._before, 0) + 1)"
        case GroupTotal(value, _, True):
            return f"{first_lookup} + {value}"
    return first_lookup
