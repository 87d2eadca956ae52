"""Earliest-deadline-first scheduling with exact weights, for any number of sources and slots.

Sources of equal weight share release times and deadlines, so they are grouped into a tier and
served round-robin. Weights based on counts of n documents produce fewer than sqrt(2 n) tiers,
regardless of the number of sources. Arbitrary-precision integers ensure no share is rounded.

Slots are split into chunks that Spark schedules in parallel. To find a chunk's initial state, the
previous chunk is first simulated with no backlog. The actual backlog then displaces the turns with
the latest deadlines in that trial run, so the result matches a sequential pass over all slots.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import batched, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staygrid.storage.scratch import save_step

# Chunking does not affect the result. Very long schedules use larger chunks, not more of them.
STRETCH_SLOTS = 100_000
MAX_CHUNKS = 1024

_TURNS_PER_BATCH = 50_000
_TURN_COLUMNS = ("tier", "turn", "release", "deadline", "slot")


class Tiers:
    """Schedules tiers given as (weight, source count). Deadline ties go to the earlier tier."""

    def __init__(self, tiers: Sequence[tuple[Fraction | int, int]]):
        scale = math.lcm(*(weight.denominator for weight, _ in tiers))
        self._tiers = [(int(weight * scale), n_sources) for weight, n_sources in tiers]
        self.total = sum(share * n_sources for share, n_sources in self._tiers)

    def fill(self, slots: range, served: list[int]) -> Iterator[tuple[int, ...]]:
        """Yield a _TURN_COLUMNS tuple for each assigned slot.

        `served` holds each tier's turn count so far and is updated in place.
        """
        pending = sorted(
            (*self._window(tier, turn), tier) for tier, turn in enumerate(served)
        )
        ready = []
        for slot in slots:
            while pending and pending[0][0] <= slot:
                heapq.heappush(ready, heapq.heappop(pending)[1:])
            if ready:
                _, tier = heapq.heappop(ready)
                yield tier, served[tier], *self._window(tier, served[tier]), slot
                served[tier] += 1
                heapq.heappush(pending, (*self._window(tier, served[tier]), tier))

    def trial(self, slots: range) -> list[int]:
        """Return each tier's turn count after `slots`, assuming no backlog from earlier slots."""
        served = [
            -(-slots.start * share // self.total) * n_sources
            for share, n_sources in self._tiers
        ]
        for _ in self.fill(slots, served):
            pass
        return served

    def settle(
        self, slots: range, initial_counts: Sequence[int], trial_counts: Sequence[int]
    ) -> list[int]:
        """Derive each tier's actual turn count after `slots` from its initial and trial counts."""
        served = list(trial_counts)
        excess = sum(trial_counts) - slots.stop
        deadlines = (
            (self._window(tier, n_turns - 1)[1], tier)
            for tier, n_turns in enumerate(trial_counts)
        )
        for _, tier in sorted(deadlines, reverse=True):
            n_in_last_window = (trial_counts[tier] - 1) % self._tiers[tier][1] + 1
            n_displaced = min(
                excess, n_in_last_window, trial_counts[tier] - initial_counts[tier]
            )
            served[tier] -= n_displaced
            excess -= n_displaced
        return served

    def _window(self, tier: int, turn: int) -> tuple[int, int]:
        share, n_sources = self._tiers[tier]
        round_index = turn // n_sources
        return round_index * self.total // share, -(
            -(round_index + 1) * self.total // share
        )


def schedule_turns(
    spark: SparkSession, weights: Sequence[tuple[Fraction, int]], n_slots: int
) -> DataFrame:
    """Schedule the first `n_slots` slots and return (tier, turn, release, deadline, slot) rows."""
    tiers = Tiers(weights)
    chunk_size = max(STRETCH_SLOTS, -(-n_slots // MAX_CHUNKS))
    bounds = [0, *range(chunk_size, n_slots, chunk_size), n_slots]
    chunks = [range(start, stop) for start, stop in pairwise(bounds)]
    initial_counts = [[0] * len(weights)]
    if trial_chunks := chunks[:-1]:
        trial_results = (
            spark.sparkContext.parallelize(trial_chunks, len(trial_chunks))
            .map(tiers.trial)
            .collect()
        )
        for slots, trial_counts in zip(trial_chunks, trial_results):
            initial_counts.append(tiers.settle(slots, initial_counts[-1], trial_counts))

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                turns = tiers.fill(chunks[row["stretch"]], row["served"])
                for turn_batch in batched(turns, _TURNS_PER_BATCH):
                    yield pa.record_batch(
                        list(map(pa.array, zip(*turn_batch))), list(_TURN_COLUMNS)
                    )

    chunk_data = {
        "stretch": range(len(initial_counts)),
        "served": pa.array(initial_counts, pa.list_(pa.int64())),
    }
    chunks_df = spark.createDataFrame(pa.table(chunk_data)).repartition(
        len(initial_counts)
    )
    return save_step(
        chunks_df.mapInArrow(
            schedule_partition, ", ".join(f"{name} long" for name in _TURN_COLUMNS)
        )
    )
