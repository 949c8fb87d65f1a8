"""The best rows of many rankings at once, kept by a task while it reads its part of the data."""

from __future__ import annotations

import numpy as np


class Leaders:
    """For each of ``slots`` rankings the ``size`` rows of highest score; equal scores go to the smaller id.

    Memory is bounded by the rankings and their size, however many rows are offered.
    """

    def __init__(self, slots: int, size: int):
        self.size = size
        self.slot, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        #: The least score that can still enter each ranking.
        self.floor = np.full(slots, np.iinfo(np.int64).min)

    def offer(self, slot: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        likely = score >= self.floor[slot]
        if not likely.any():
            return
        slot = np.concatenate([self.slot, slot[likely]])
        score = np.concatenate([self.score, score[likely]])
        id = np.concatenate([self.id, id[likely]])
        order = np.lexsort((id, -score, slot))
        slot, score, id = slot[order], score[order], id[order]
        place = np.arange(len(slot))
        rank = place - np.maximum.accumulate(np.where(np.r_[True, slot[1:] != slot[:-1]], place, 0))
        kept = rank < self.size
        last = rank == self.size - 1
        self.floor[slot[last]] = score[last]
        self.slot, self.score, self.id = slot[kept], score[kept], id[kept]
