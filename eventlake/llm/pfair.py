"""Earliest-deadline-first scheduling of Pfair windows, one range of slots per task.

Sources with equal weights have identical windows, so they form a *group* and share its turns
round-robin. Integer weights that sum to n have at most sqrt(2n) distinct values, regardless of the
number of sources.

The only state a range needs is each group's turn count at its start. Blocks due by then are
complete, and each group has at most one more block released. Those blocks have the lowest priority,
so the number already scheduled is the most by which the *backlog* of released blocks has ever
fallen below their count. The backlog depends only on the weights, so ranges can run in parallel.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array, struct

from eventlake.llm import batches
from eventlake.llm.batches import Batches, Columns
from eventlake.session import get_shuffle_partitions

SLOTS_PER_RANGE = 50_000
TURNS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ShareGroups:
    """Group g has ``sizes[g]`` sources, each allocated ``shares[g]`` slots per ``period``."""

    shares: Sequence[int]
    sizes: Sequence[int]
    period: int

    def release(self, group: int, block: int) -> int:
        """Return the earliest slot in which a block can be scheduled."""
        return block * self.period // self.shares[group]

    def deadline(self, group: int, block: int) -> int:
        """Return a block's deadline slot (exclusive)."""
        return -(-(block + 1) * self.period // self.shares[group])

    def blocks_due(self, slot: int) -> list[int]:
        """Return, for each group, the number of blocks per source due before ``slot``."""
        return [slot * share // self.period for share in self.shares]


def build_schedule_table(
    spark: SparkSession, groups: ShareGroups, slots: int
) -> DataFrame:
    """Return each ``slot`` below ``slots`` with its ``group`` and that group's ``turn`` index."""
    # Each range sends backlog minima to every later range. At this range size, that costs no more
    # than scheduling the slots.
    range_size = max(SLOTS_PER_RANGE, math.isqrt(slots * len(groups.shares)))
    starts = range(0, slots, range_size)
    num_partitions = max(1, min(len(starts), get_shuffle_partitions(spark)))
    ranges = spark.range(0, slots, range_size, num_partitions).toDF("start")
    backlog_fn = partial(_compute_min_backlogs, groups, starts)
    min_backlogs = batches.map_batches(
        ranges, backlog_fn, "start long, until long, backlog long"
    )
    history = sort_array(collect_list(struct("until", "backlog"))).alias("lows")
    histories = (
        min_backlogs.repartition(num_partitions, "start").groupBy("start").agg(history)
    )
    schedule_fn = partial(_schedule_ranges, groups, starts)
    return batches.map_batches(
        histories, schedule_fn, "group int, turn long, slot long"
    )


def iter_schedule(
    groups: ShareGroups, turn_counts: Sequence[int], slots: range
) -> Iterator[tuple[int, ...]]:
    """Yield (group, turn, slot) tuples, resuming from ``turn_counts``.

    Deadline ties go to the lower-indexed group.
    """
    turn_counts, sizes = list(turn_counts), groups.sizes
    unreleased = sorted(
        (groups.release(group, turn // sizes[group]), group)
        for group, turn in enumerate(turn_counts)
    )
    ready: list[tuple[int, int]] = []
    for slot in slots:
        while unreleased and unreleased[0][0] <= slot:
            group = heapq.heappop(unreleased)[1]
            heapq.heappush(
                ready,
                (groups.deadline(group, turn_counts[group] // sizes[group]), group),
            )
        group = ready[0][1]
        yield group, turn_counts[group], slot
        turn_counts[group] += 1
        block, member_idx = divmod(turn_counts[group], sizes[group])
        if not member_idx:
            heapq.heappop(ready)
            heapq.heappush(unreleased, (groups.release(group, block), group))


def _compute_backlogs(groups: ShareGroups, slots: range) -> np.ndarray:
    """Return the number of released but unscheduled blocks after each slot in ``slots``."""
    arrivals = np.zeros(len(slots), np.int64)
    prior_arrivals = 0
    for group, (share, size) in enumerate(zip(groups.shares, groups.sizes)):
        start_block, stop_block = (
            -(-slot * share // groups.period) for slot in (slots.start, slots.stop)
        )
        releases = (
            groups.release(group, block) - slots.start
            for block in range(start_block, stop_block)
        )
        arrivals[np.fromiter(releases, np.int64)] += size
        prior_arrivals += start_block * size
    return prior_arrivals - slots.start + np.cumsum(arrivals - 1)


def _compute_min_backlogs(
    groups: ShareGroups, starts: range, rows: Batches
) -> Iterator[Columns]:
    """For each later range, yield the minimum backlog between the releases of its open blocks."""
    for batch in rows:
        for start in batch["start"].to_pylist():
            if start == 0:
                # The first range has no predecessor, so seed it with an empty backlog.
                yield [0], [0], [0]
            stop = min(start + starts.step, starts.stop)
            backlogs = _compute_backlogs(groups, range(start, stop))
            for later_start in range(stop, starts.stop, starts.step):
                releases = (
                    groups.release(*due)
                    for due in enumerate(groups.blocks_due(later_start))
                )
                boundaries = np.array(
                    sorted({start, *(slot for slot in releases if start < slot < stop)})
                )
                min_backlogs = np.minimum.reduceat(backlogs, boundaries - start)
                yield [later_start] * len(boundaries), np.append(
                    boundaries[1:], stop
                ), min_backlogs


def _count_turns_before(
    groups: ShareGroups, start: int, min_backlogs: Iterable[dict[str, int]]
) -> list[int]:
    """Return the number of turns each group has taken before slot ``start``."""
    blocks = groups.blocks_due(start)
    turn_counts = [block * size for block, size in zip(blocks, groups.sizes)]
    unreleased = sorted((groups.release(*due), due[0]) for due in enumerate(blocks))
    ready = []
    remaining = list(groups.sizes)
    backlog = 0
    for interval in min_backlogs:
        while unreleased and unreleased[0][0] < interval["until"]:
            group = heapq.heappop(unreleased)[1]
            heapq.heappush(ready, (groups.deadline(group, blocks[group]), group))
            backlog += remaining[group]
        while backlog > interval["backlog"]:
            group = ready[0][1]
            num_scheduled = min(remaining[group], backlog - interval["backlog"])
            turn_counts[group] += num_scheduled
            remaining[group] -= num_scheduled
            backlog -= num_scheduled
            if not remaining[group]:
                heapq.heappop(ready)
    return turn_counts


def _schedule_ranges(
    groups: ShareGroups, starts: range, rows: Batches
) -> Iterator[Columns]:
    for batch in rows:
        for start, min_backlogs in zip(batch["start"].to_pylist(), batch["lows"]):
            slots = range(start, min(start + starts.step, starts.stop))
            schedule = iter_schedule(
                groups, _count_turns_before(groups, start, min_backlogs.as_py()), slots
            )
            while chunk := list(islice(schedule, TURNS_PER_BATCH)):
                yield list(zip(*chunk))
