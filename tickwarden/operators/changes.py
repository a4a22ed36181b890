"""Skew-tolerant change detection: filter a series to the rows that changed since the last retained row.

The rows retained in a slice depend on the state retained before it. However, only a few rows can be the
first one retained: new maxima, new minima, and the first change in an exact-match column. One backward pass
finds these entry candidates and the last retained row that results from each. Each such last row points to
its successor in a later slice, and pointer doubling resolves that chain, so slices run in parallel.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import groupby, pairwise
from operator import attrgetter, gt, itemgetter, lt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwarden.operators.forests import resolve_roots
from tickwarden.operators.ordered import SLICE, OrderedFrame
from tickwarden.operators.sweeps import Rows, map_partition_rows
from tickwarden.workspace import materialize, scratch_space

ChangePredicate = Callable[[tuple, tuple], bool]
IDS_PER_PARTITION = 1 << 40


def keep_changes(
    ordered: OrderedFrame, tracked_cols: Sequence[str], has_changed: ChangePredicate
) -> DataFrame:
    """Keep each key's first row and every later row whose `tracked_cols` changed since the last retained row.

    The last tracked column is numeric and may have a tolerance. `has_changed(last_state, state)` must be
    monotonic in it: if true for one value, it must be true for all values further away in that direction.
    The other tracked columns are exact-match: the predicate must be true whenever one of them differs.
    The result contains the key, tracked and ordering columns.
    """
    with scratch_space(ordered.sliced.sparkSession):
        inherited_states = _get_inherited_states(ordered, tracked_cols, has_changed)
    part_end = len(ordered.part)
    state_end = len(ordered.part) + len(tracked_cols)

    def filter_changes(rows: Rows) -> Rows:
        for part, part_rows in groupby(rows, itemgetter(slice(part_end))):
            last_state = inherited_states.get(part)
            for row in part_rows:
                if last_state is None or has_changed(
                    last_state, row[part_end:state_end]
                ):
                    last_state = row[part_end:state_end]
                    yield row

    partitioned_df = ordered.in_parts(
        ordered.sliced.select(*ordered.part, *tracked_cols, *ordered.order)
    )
    return map_partition_rows(
        partitioned_df, filter_changes, partitioned_df.schema
    ).drop(SLICE)


class _BoundaryMarker(NamedTuple):
    id: int
    state: tuple
    leads_to: object = None


class _Lookahead:
    """Monotonic stacks for finding the first change from a given state. Rows must be added in reverse order."""

    def __init__(self, has_changed: ChangePredicate):
        self._has_changed = has_changed
        self._highs = []
        self._lows = []
        self._outright = []

    def add(self, marker: _BoundaryMarker) -> None:
        if self._differs_outright(marker.state):
            self._highs, self._lows, self._outright = [], [], self._highs[-1:]
        for stack, compare in ((self._highs, gt), (self._lows, lt)):
            while stack and not compare(stack[-1].state[-1], marker.state[-1]):
                stack.pop()
            stack.append(marker)

    def first_change(self, last_state: tuple) -> _BoundaryMarker | None:
        if self._differs_outright(last_state):
            return self._highs[-1]

        def search_stack(
            stack: list[_BoundaryMarker], compare: Callable
        ) -> list[_BoundaryMarker]:
            def is_within_tolerance(marker: _BoundaryMarker) -> bool:
                return not (
                    compare(marker.state[-1], last_state[-1])
                    and self._has_changed(last_state, marker.state)
                )

            change_count = bisect_left(stack, True, key=is_within_tolerance)
            return [stack[change_count - 1]] if change_count else []

        candidates = (
            search_stack(self._highs, gt)
            + search_stack(self._lows, lt)
            + self._outright
        )
        return min(candidates, key=attrgetter("id"), default=None)

    def openings(self) -> list[_BoundaryMarker]:
        return self._highs + self._lows + self._outright

    def _differs_outright(self, state: tuple) -> bool:
        return bool(self._highs) and self._highs[-1].state[:-1] != state[:-1]


def _get_inherited_states(
    ordered: OrderedFrame, tracked_cols: Sequence[str], has_changed: ChangePredicate
) -> dict[tuple, tuple]:
    """Return the last retained state before each part that continues a key. Collects at most two rows per slice."""
    parts = [
        tuple(row) for row in ordered.borders.orderBy(*ordered.keys, SLICE).collect()
    ]
    markers_df = materialize(
        _build_boundary_markers(ordered, tracked_cols, has_changed, parts)
    )
    state = F.struct(*tracked_cols)
    summaries = (
        markers_df.groupBy("_part")
        .agg(F.min(state), F.max(state), F.min_by("_last", "_id"))
        .collect()
    )
    state_bounds = {
        part_idx: (tuple(min_state), tuple(max_state))
        for part_idx, min_state, max_state, _ in summaries
    }
    start_ids = [
        last_id
        for idx, *_, last_id in summaries
        if idx == 0 or parts[idx - 1][1:] != parts[idx][1:]
    ]

    def route_last_rows(rows: Rows) -> Rows:
        """Route each last retained row to the next part of the same key that contains a change from it."""
        for part_idx, part_rows in groupby(rows, itemgetter(0)):
            lookahead = _Lookahead(has_changed)
            for later_idx in range(len(parts) - 1, part_idx, -1):
                if parts[later_idx][1:] == parts[part_idx][1:]:
                    for bound in state_bounds[later_idx]:
                        lookahead.add(_BoundaryMarker(later_idx, bound))
            for row in part_rows:
                if target := lookahead.first_change(row[3:]):
                    yield target.id, row[1], None, *row[3:]

    def link_successors(rows: Rows) -> Rows:
        for _, part_rows in groupby(rows, itemgetter(0)):
            lookahead = _Lookahead(has_changed)
            for row in part_rows:
                if row[2] is None:
                    yield row[1], lookahead.first_change(row[3:]).leads_to
                else:
                    lookahead.add(_BoundaryMarker(row[1], row[3:], row[2]))

    last_rows_df = markers_df.filter("_id = _last")
    routed_df = markers_df.union(
        map_partition_rows(
            last_rows_df.sortWithinPartitions("_part"),
            route_last_rows,
            markers_df.schema,
        )
    )
    routed_df = routed_df.repartition("_part").sortWithinPartitions(
        "_part", F.desc("_id")
    )
    nodes_df = last_rows_df.select(
        "_part",
        F.col("_id").alias("node"),
        state.alias("state"),
        F.lit(0).alias("forest"),
    )
    nodes_df = nodes_df.join(
        map_partition_rows(routed_df, link_successors, "node bigint, parent bigint"),
        "node",
        "left",
    )
    chains_df = resolve_roots(
        nodes_df.withColumn("weight", F.col("node").isin(start_ids).cast("bigint")),
        ["forest"],
    )
    last_states = dict(
        chains_df.filter("subtree_weight > 0").select("_part", "state").collect()
    )

    inherited_states: dict[tuple, tuple] = {}
    for part_idx, (part, next_part) in enumerate(pairwise(parts)):
        if part[1:] == next_part[1:]:
            inherited_states[next_part] = tuple(
                last_states.get(part_idx) or inherited_states[part]
            )
    return inherited_states


def _build_boundary_markers(
    ordered: OrderedFrame,
    tracked_cols: Sequence[str],
    has_changed: ChangePredicate,
    parts: Sequence[tuple],
) -> DataFrame:
    """Return the entry candidates of `parts` and the last retained row that results from each.

    Each marker has a `_part` index, an `_id` that follows row order, and its last retained row's id in `_last`.
    """
    part_indices = {part: part_idx for part_idx, part in enumerate(parts)}
    part_end = len(ordered.part)

    def find_markers(rows: Rows) -> Rows:
        for part, part_rows in groupby(rows, itemgetter(slice(part_end))):
            part_idx, lookahead = part_indices[part], _Lookahead(has_changed)
            for offset_from_end, row in enumerate(part_rows):
                current = _BoundaryMarker(
                    part_idx * IDS_PER_PARTITION - offset_from_end, row[part_end:]
                )
                next_change = lookahead.first_change(current.state)
                lookahead.add(
                    _BoundaryMarker(
                        current.id,
                        current.state,
                        next_change.leads_to if next_change else current,
                    )
                )
            pairs = (
                (marker, entry.leads_to)
                for entry in lookahead.openings()
                for marker in (entry, entry.leads_to)
            )
            yield from {
                (part_idx, marker.id, last_marker.id, *marker.state)
                for marker, last_marker in pairs
            }

    boundary_df = ordered.border_rows().repartitionById(ordered.slices, SLICE)
    reversed_df = boundary_df.sortWithinPartitions(
        *ordered.part, *map(F.desc, ordered.order)
    ).select(*ordered.part, *tracked_cols)
    fields = [
        *StructType.fromDDL("_part int, _id bigint, _last bigint"),
        *boundary_df.select(*tracked_cols).schema,
    ]
    return map_partition_rows(reversed_df, find_markers, StructType(fields))
