"""Greedy nearest-neighbour matching over slabs of the score axis, with the result of one pass over everything.

Treated rows are served in order, each by the nearest control that is still free. Seen from the controls, each one ends
up with the earliest row that wants it. So rows may also be served out of order: a row that comes late takes its nearest
control from any later row, which then looks further. Whatever the order, the same pairs remain in the end.

This lets every slab of neighbouring scores be settled by a task of its own. A row whose nearest control may lie outside
its slab moves on to the slab next to it, and slabs with newcomers are settled again until nobody moves.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incrementum.operators.greedy_match import caliper_greedy

FREE = 1 << 62
NOWHERE = -1
STATE = ["score", "slab", "first_slab", "last_slab", "held", *(f"{side}_{c}" for side in ("left", "right") for c in ("slab", "gap", "id"))]


class Controls:
    """A slab's controls by score and id, with the rank of the row that holds each; a tree of maxima finds takers fast."""

    def __init__(self, ranks: np.ndarray):
        self.size = 1 << max(0, len(ranks) - 1).bit_length()
        levels = [np.full(self.size, -1, dtype=np.int64)]
        levels[0][: len(ranks)] = ranks
        while len(levels[-1]) > 1:
            levels.append(np.maximum(levels[-1][::2], levels[-1][1::2]))
        self.rank = [-1, *np.concatenate(levels[::-1]).tolist()]

    def holder(self, control: int) -> int:
        return self.rank[control + self.size]

    def hold(self, control: int, rank: int) -> None:
        i = control + self.size
        self.rank[i] = rank
        while i > 1:
            i //= 2
            self.rank[i] = max(self.rank[2 * i], self.rank[2 * i + 1])

    def first(self, start: int, rank: int) -> int:
        """The first control from `start` on that is free or held by a row after `rank`, or -1."""
        if start >= self.size:
            return -1
        i = start + self.size
        while self.rank[i] <= rank:
            while i & 1:
                i //= 2
            if not i:
                return -1
            i += 1
        while i < self.size:
            i = 2 * i if self.rank[2 * i] > rank else 2 * i + 1
        return i - self.size

    def last(self, end: int, rank: int) -> int:
        """The last control before `end` that is free or held by a row after `rank`, or -1."""
        if not end:
            return -1
        i = end - 1 + self.size
        while self.rank[i] <= rank:
            while not i & 1:
                i //= 2
            if i == 1:
                return -1
            i -= 1
        while i < self.size:
            i = 2 * i + 1 if self.rank[2 * i + 1] > rank else 2 * i
        return i - self.size


def settle(
    slab: int, slabs: tuple[int, int], scores: np.ndarray, ids: np.ndarray, rows: dict[str, np.ndarray], caliper: float
) -> np.ndarray:
    """Serve the treated rows in a slab; `rows` has their columns, in order, and includes rows that hold a control there.

    `scores` and `ids` are the slab's controls, sorted; `slabs` is the range that holds controls of this block. Each
    treated row knows the position of the control it `held` (-1 for none) and, to its left and its right, the slab to
    search next and the least gap and id to expect there. Brings these columns up to date and returns the positions of
    the rows that hold a control or have to look in another slab.
    """
    score, held = rows["score"], rows["held"]
    ranks = np.full(len(scores), FREE, dtype=np.int64)
    holding = np.flatnonzero(held >= 0)
    ranks[held[holding]] = holding
    controls = Controls(ranks)
    here = np.searchsorted(scores, score, side="right")
    first_equal = np.searchsorted(scores, scores)
    sides = [(step, *(rows[f"{side}_{c}"] for c in ("slab", "gap", "id"))) for side, step in (("left", -1), ("right", 1))]
    waiting, moved = np.flatnonzero(held < 0).tolist(), []
    while waiting:
        rank = heapq.heappop(waiting)
        best = None
        for step, next_slab, gap, least_id in sides:
            at = -1
            if next_slab[rank] == slab:
                start = int(here[rank])
                at = controls.last(start, rank) if step < 0 else controls.first(start, rank)
                if at >= 0:
                    if step < 0:  # of equal scores, the smallest id comes first
                        at = controls.first(int(first_equal[at]), rank)
                    gap[rank], least_id[rank] = abs(score[rank] - scores[at]), ids[at]
                else:
                    # What lies beyond is further away than all that was seen here.
                    next_slab[rank] = slab + step if slabs[0] <= slab + step <= slabs[1] else NOWHERE
                    if len(scores):
                        gap[rank] = max(gap[rank], step * (scores[-1 if step > 0 else 0] - score[rank]))
                    least_id[rank] = FREE
            if next_slab[rank] != NOWHERE and gap[rank] <= caliper:
                option = (gap[rank], least_id[rank]), at, next_slab[rank]
                if best is None or option[0] < best[0]:
                    best = option
        if best is None:
            continue
        _, at, target = best
        if at < 0:
            rows["slab"][rank] = target
            moved.append(rank)
            continue
        late = controls.holder(at)
        if late != FREE:
            held[late] = -1
            heapq.heappush(waiting, late)
        held[rank] = at
        controls.hold(at, rank)
    return np.concatenate((np.flatnonzero(held >= 0), np.array(moved, dtype=np.int64)))


def _sorted(table: pa.Table, columns: Sequence[str]) -> pa.Table:
    return table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in columns], null_placement="at_start"))


def _runs(names: pa.ChunkedArray) -> dict[str, slice]:
    """Where the rows of each value of a sorted column stand."""
    coded = pa.concat_arrays([pa.array([], names.type), *names.chunks]).dictionary_encode()
    bounds = np.searchsorted(coded.indices.to_numpy(), np.arange(len(coded.dictionary) + 1)).tolist()
    return dict(zip(coded.dictionary.to_pylist(), map(slice, bounds[:-1], bounds[1:]), strict=True))


def _settled(order: Sequence[str], caliper: float) -> Callable:
    """Settles all blocks of one slab. Columns stay Arrow and NumPy arrays, which are small and keep large ids exact."""

    def run(key: tuple, treated: pa.Table, controls: pa.Table) -> pa.Table:
        treated, controls = _sorted(treated, ["_block", *order, "score"]), _sorted(controls, ["_block", "score", "control_user_id"])
        columns = {c: treated[c].to_numpy().copy() for c in STATE}
        scores, ids = controls["score"].to_numpy(), controls["control_user_id"].to_numpy()
        of_block = _runs(controls["_block"])
        stay, found = [], []
        for block, at in _runs(treated["_block"]).items():
            rows = {c: v[at] for c, v in columns.items()}
            own = of_block.get(block, slice(0, 0))
            slabs = int(rows["first_slab"][0]), int(rows["last_slab"][0])
            if slabs[0] == slabs[1]:  # all its controls are here: one pass in order is enough
                kept, taken = caliper_greedy(rows["score"], scores[own], ids[own], caliper)
                rows["held"][kept] = taken
            else:
                kept = settle(key[0].as_py(), slabs, scores[own], ids[own], rows, caliper)
            stay.append(kept + at.start)
            found.append(np.where(rows["held"][kept] < 0, -1, rows["held"][kept] + own.start))
        stay, found = (np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in (stay, found))
        result = treated.take(stay)
        for c, v in columns.items():
            result = result.set_column(result.schema.get_field_index(c), c, pa.array(v[stay], treated.schema.field(c).type))
        held = pa.array(found, mask=found < 0)
        return result.append_column("control_user_id", pa.array(ids).take(held)).append_column("control_score", pa.array(scores).take(held))

    return run


def match_in_slabs(
    treated: DataFrame,
    controls: DataFrame,
    blocks: Sequence[str],
    order: Sequence[str],
    caliper: float,
    slab_rows: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Match treated rows, in ascending `order` within each block, to the nearest free control within the caliper.

    `treated` has the block and order columns and `score`; `controls` has the block columns, `control_user_id` and
    `score`. Block columns are never NULL. Ties go to the smallest control id. Returns the matched treated rows with
    `control_user_id` and `control_score`.

    The score axis is cut into slabs of about `slab_rows` rows of both arms, never between equal scores; a task holds
    one slab. `store` writes an intermediate table and reads it back.
    """
    block = F.concat_ws("\x1f", *blocks).alias("_block")
    both = treated.select(block, *order, "score", F.lit(None).cast("long").alias("control_user_id")).unionByName(
        controls.select(block, "score", "control_user_id"), allowMissingColumns=True
    )
    slabs = math.ceil(both.count() / slab_rows) or 1
    if slabs > 1:
        both = store(both.repartitionByRange(slabs, "_block", "score").withColumn("slab", F.spark_partition_id()))
    else:
        both = both.withColumn("slab", F.lit(0))
    is_control = F.col("control_user_id").isNotNull()
    # Aliases tell these columns from those of the treated rows, which come from the same table.
    all_controls = both.where(is_control).select(*(F.col(c).alias(c) for c in ("_block", "slab", "score", "control_user_id")))
    ranges = all_controls.groupBy("_block").agg(F.min("slab").alias("first_slab"), F.max("slab").alias("last_slab"))
    # A row outside the range of its block's controls starts at the nearest end and has nothing on its other side.
    own, low, high = F.col("slab"), F.col("first_slab"), F.col("last_slab")
    rows = both.where(~is_control).join(ranges, "_block").select(
        "_block", *order, "score", F.greatest(low, F.least(own, high)).alias("slab"), "first_slab", "last_slab", F.lit(-1).cast("long").alias("held"),
        F.when(own < low, NOWHERE).otherwise(F.least(own, high)).alias("left_slab"), F.lit(0.0).alias("left_gap"), F.lit(0).cast("long").alias("left_id"),
        F.when(own > high, NOWHERE).otherwise(F.greatest(own, low)).alias("right_slab"), F.lit(0.0).alias("right_gap"), F.lit(0).cast("long").alias("right_id"),
    )
    given = rows.columns
    found = T.StructType([*rows.schema, T.StructField("control_user_id", T.LongType()), T.StructField("control_score", T.DoubleType())])
    run = _settled(order, caliper)
    if slabs == 1:
        return rows.groupBy("slab").cogroup(all_controls.groupBy("slab")).applyInArrow(run, found)
    here, rest = all_controls, None
    while True:
        moving = rows.groupBy("slab").cogroup(here.groupBy("slab")).applyInArrow(run, found)
        state = store(moving if rest is None else moving.unionByName(rest))
        busy = store(state.where(F.col("held") < 0).select("slab").distinct())
        if busy.isEmpty():
            return state
        here = all_controls.join(busy, "slab", "left_semi")
        rows = state.join(busy, "slab", "left_semi").select(*given)
        rest = state.join(busy, "slab", "left_anti").select(*found.names)
