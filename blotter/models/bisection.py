"""Bisect a connected region into two connected, compact parts with given target loads."""

import heapq
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import product

import pandas as pd

from blotter.operators.grid import NEIGHBOUR_OFFSETS

# Side length of a whole grid cell in lattice units. Plots are squares; a sub-cell has side 1.
CELL_SIDE = 8

PlotIds = set[int]

_DIRECTIONS = tuple(offset for offset in NEIGHBOUR_OFFSETS if any(offset))

# A cut as long as the region's width costs the same as this imbalance, as a fraction of beat load.
_COMPACTNESS_WEIGHT = 0.1


def halve(piece: pd.DataFrame) -> pd.DataFrame:
    """Bisect a region and divide its ``beats``, numbered from ``beat``, between the two halves.

    Each row of ``piece`` is a plot with a corner (``x``, ``y``), a ``side`` and a load ``count``.
    """
    piece = piece.sort_values(["x", "y"], ignore_index=True)
    num_beats = min(int(piece["beats"].iloc[0]), len(piece))
    if num_beats == 1:
        return piece.assign(beats=1)
    _, second_half = _PlotGraph(piece).best_cut(set(piece.index), num_beats)
    in_second_half = piece.index.isin(second_half)
    return piece.assign(
        beat=piece["beat"] + in_second_half * (num_beats // 2),
        beats=num_beats // 2 + in_second_half * (num_beats % 2),
    )


class _PlotGraph:
    """Adjacency graph of a region: loads, centres and shared border lengths, indexed by plot ID."""

    def __init__(self, piece: pd.DataFrame) -> None:
        squares = list(zip(*(piece[name].tolist() for name in ("x", "y", "side"))))
        id_by_square = {square: plot_id for plot_id, square in enumerate(squares)}
        self._loads = (piece["count"] + 1e-6).tolist()
        self._centres = [(2 * x + side, 2 * y + side) for x, y, side in squares]
        self._width = float((piece["side"] ** 2).sum()) ** 0.5
        self._borders = [Counter() for _ in squares]
        for (x, y, side), borders in zip(squares, self._borders):
            for edge_offset, normal_offset in product(range(side), (-1, side)):
                for u, v in (x + edge_offset, y + normal_offset), (
                    x + normal_offset,
                    y + edge_offset,
                ):
                    cell = u - u % CELL_SIDE, v - v % CELL_SIDE, CELL_SIDE
                    borders[id_by_square.get((u, v, 1), id_by_square.get(cell))] += 1

    def best_cut(self, plots: PlotIds, num_beats: int) -> tuple[PlotIds, PlotIds]:
        """Return the lowest-cost cut among the eight sweep directions."""
        beat_counts = (num_beats // 2, num_beats - num_beats // 2)
        target_load = self._load(plots) * beat_counts[0] / num_beats
        cuts = [self._cut(plots, target_load, direction) for direction in _DIRECTIONS]
        if not 2 < num_beats <= 4:
            return min(cuts, key=lambda halves: self._cost(halves, beat_counts))

        # A balanced cut can leave a half whose high-load plots prevent an even split, so look one
        # level ahead and score the penultimate cut by the final beats it produces.
        def lookahead_cost(halves: tuple[PlotIds, PlotIds]) -> tuple[int, float]:
            regions = []
            for half, beat_count in zip(halves, beat_counts):
                regions += (
                    self.best_cut(half, 2)
                    if beat_count == 2 and len(half) > 1
                    else [half]
                )
            return -len(regions), self._cost(regions, [1] * len(regions))

        return min(cuts, key=lookahead_cost)

    def _load(self, plots: PlotIds) -> float:
        return sum(self._loads[plot] for plot in plots)

    def _cost(self, regions: Sequence[PlotIds], beat_counts: Sequence[int]) -> float:
        """Return the maximum load imbalance, measured in beats, plus a border length penalty."""
        loads = list(map(self._load, regions))
        load_per_beat = sum(loads) / sum(beat_counts)
        imbalance = max(
            abs(load / load_per_beat - beat_count)
            for load, beat_count in zip(loads, beat_counts)
        )
        total_perimeter = sum(
            length
            for region in regions
            for plot in region
            for neighbour, length in self._borders[plot].items()
            if neighbour not in region
        )
        return imbalance + _COMPACTNESS_WEIGHT * total_perimeter / 2 / self._width

    def _cut(
        self, plots: PlotIds, target_load: float, direction: tuple[int, int]
    ) -> tuple[PlotIds, PlotIds]:
        """Split into two connected halves, growing the first until it is near ``target_load``."""
        remaining, swept_load = set(plots), 0.0
        for plot in self._sweep(plots, direction):
            if len(remaining) == 1 or (
                swept_load and swept_load + self._loads[plot] / 2 > target_load
            ):
                break
            swept_load += self._loads[plot]
            remaining.remove(plot)
        # Plots that the sweep disconnected from the opposite end go to the first half.
        second_half = set(self._sweep(remaining, (-direction[0], -direction[1])))
        return plots - second_half, second_half

    def _sweep(self, plots: PlotIds, direction: tuple[int, int]) -> Iterator[int]:
        """Yield connected plots best-first, by lowest projection onto ``direction``."""

        def priority(plot: int) -> tuple[int, int]:
            x, y = self._centres[plot]
            return x * direction[0] + y * direction[1], plot

        frontier = [min(map(priority, plots))]
        unvisited = plots - {frontier[0][1]}
        while frontier:
            _, plot = heapq.heappop(frontier)
            yield plot
            for neighbour in unvisited.intersection(self._borders[plot]):
                unvisited.remove(neighbour)
                heapq.heappush(frontier, priority(neighbour))
