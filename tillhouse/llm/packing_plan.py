"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), computed on a histogram of lengths.

Sequences with the same layout are handled as one run, so the running time and plan size depend on the capacity
and the number of groups, not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from tillhouse.llm.configurations import solve_configuration_lp


class Placement(NamedTuple):
    """An assignment of the chunks of one length with ranks in [`first_rank`, `end_rank`) to consecutive sequences
    from `first_sequence`. Each sequence receives `per_sequence` chunks, starting at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int, small: int
) -> list[Placement]:
    """Compute placements for all chunks from a histogram of their lengths.

    Chunks longer than `small` are sorted into `groups` groups of equal cardinality and rounded up to their group's
    maximum length. The configuration LP is solved for these few sizes, and its solution is filled with the actual
    chunks. Small chunks and those left over from fractional configurations are then packed by best-fit decreasing.
    """
    packer = _Packer(histogram, capacity)
    size_classes = linear_groups(
        {length: n for length, n in histogram.items() if small < length < capacity},
        groups,
    )
    if size_classes:
        queues = list(size_classes.values())
        demands = np.array(
            [sum(count for _, count in queue) for queue in queues], float
        )
        for configuration, n_sequences in solve_configuration_lp(
            np.array(list(size_classes)), demands, capacity
        ):
            if n_sequences >= 1:
                packer.substitute(
                    [queues[index] for index in configuration], int(n_sequences)
                )
    for length in sorted(histogram, reverse=True):
        packer.best_fit(length)
    return packer.placements


def linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to its actual lengths and counts, longest first. Equal rounded sizes are merged."""
    cardinality = -(-sum(histogram.values()) // groups)
    size_classes: dict[int, deque[list[int]]] = {}
    rounded_size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, cardinality
            n_assigned = min(count, free_slots)
            size_classes.setdefault(rounded_size, deque()).append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return size_classes


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._placed: Counter[int] = Counter()
        self._by_room: list[_SequenceRun] = []
        self._sequences = 0

    def substitute(self, slot_queues: list[deque[list[int]]], count: int) -> None:
        """Open `count` sequences and fill each slot of their configuration from its queue of actual lengths."""
        runs = [self._open(count)]
        for queue in slot_queues:
            pending, runs = runs, []
            while pending and queue:
                run = pending.pop()
                length, available = queue[0]
                filled, remainder = self._place(
                    run, length, 1, min(run.count, available)
                )
                runs.append(filled)
                pending += remainder
                queue[0][1] -= filled.count
                if not queue[0][1]:
                    queue.popleft()
            runs += pending
        for run in runs:
            insort(self._by_room, run)

    def best_fit(self, length: int) -> None:
        """Place each remaining chunk of `length` in the fullest sequence it fits, opening a new one if needed."""
        while n_unplaced := self._histogram[length] - self._placed[length]:
            best_index = bisect_left(self._by_room, (length,))
            if best_index < len(self._by_room):
                run = self._by_room.pop(best_index)
            else:
                run = self._open(max(1, n_unplaced // (self._capacity // length)))
            # A sequence that just received a chunk remains the best fit until no more chunks of this length fit.
            per_sequence = min(run.room // length, n_unplaced)
            filled, remainder = self._place(
                run, length, per_sequence, min(run.count, n_unplaced // per_sequence)
            )
            for subrun in (filled, *remainder):
                insort(self._by_room, subrun)

    def _open(self, count: int) -> _SequenceRun:
        self._sequences += count
        return _SequenceRun(self._capacity, self._sequences - count, count)

    def _place(
        self, run: _SequenceRun, length: int, per_sequence: int, count: int
    ) -> tuple[_SequenceRun, list[_SequenceRun]]:
        """Add chunks to the first `count` sequences of a run. Return those sequences and any remainder of the run."""
        first_rank = self._placed[length]
        self._placed[length] += count * per_sequence
        offset = self._capacity - run.room
        self.placements.append(
            Placement(
                length,
                first_rank,
                self._placed[length],
                run.first,
                per_sequence,
                offset,
            )
        )
        remainder = (
            [_SequenceRun(run.room, run.first + count, run.count - count)]
            if count < run.count
            else []
        )
        return (
            _SequenceRun(run.room - length * per_sequence, run.first, count),
            remainder,
        )
