"""A static binary fuse filter of 64-bit keys: no false negatives, one false positive in 256."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from regspan.llm.words import mix


@dataclass(frozen=True)
class FuseFilter:
    """Three slots of ``prints`` in neighbouring segments combine to the fingerprint of each key."""

    seed: int
    segment: int
    prints: np.ndarray

    def slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The three slots (one row each) and the fingerprint of each key."""
        h = mix(keys.view(np.uint64) + np.uint64(self.seed))
        starts = np.uint64(len(self.prints) - 2 * self.segment)
        first = ((h >> np.uint64(32)) * starts) >> np.uint64(32)
        within = np.uint64(self.segment - 1)
        size = np.uint64(self.segment)
        spread = mix(h)
        slots = np.stack([first, (first + size) ^ (spread & within), (first + 2 * size) ^ ((spread >> np.uint64(20)) & within)])
        return slots.astype(np.int64), (spread >> np.uint64(56)).astype(np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the set; always true for those that are."""
        if not len(self.prints):
            return np.zeros(len(keys), bool)
        (a, b, c), mark = self.slots(keys)
        return (self.prints[a] ^ self.prints[b] ^ self.prints[c]) == mark


def build(keys: np.ndarray) -> FuseFilter:
    """Build the filter of a set of distinct 64-bit keys.

    Keys that have a slot to themselves are taken away, round by round; in reverse order, each key's own
    slot is then set so that its three slots combine to its fingerprint. Another seed is tried if keys are left.
    """
    n = len(keys)
    if not n:
        return FuseFilter(0, 1, np.zeros(0, np.uint8))
    segment = 1 << max(2, min(18, int(np.log(n) / np.log(3.33) + 2.25)))
    room = int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))) + 8
    size = segment * (max(1, -(-room // segment)) + 2)
    for seed in range(1, 100):
        made = FuseFilter(seed, segment, np.zeros(size, np.uint8))
        slots, mark = made.slots(keys)
        users = np.bincount(slots.ravel(), minlength=size)
        who = np.zeros(size, np.int64)  # the exclusive or of the keys in a slot: the key itself if it is alone
        np.bitwise_xor.at(who, slots.ravel(), np.tile(np.arange(n), 3))
        rounds, alone = [], np.flatnonzero(users == 1)
        while len(alone):
            taken, at = np.unique(who[alone], return_index=True)
            rounds.append((taken, alone[at]))
            touched = slots[:, taken].ravel()
            np.subtract.at(users, touched, 1)
            np.bitwise_xor.at(who, touched, np.tile(taken, 3))
            touched = np.unique(touched)
            alone = touched[users[touched] == 1]
        if sum(len(taken) for taken, _ in rounds) == n:
            prints = made.prints
            for taken, own in reversed(rounds):
                a, b, c = slots[:, taken]
                prints[own] = mark[taken] ^ prints[a] ^ prints[b] ^ prints[c]  # its own slot is still 0
            return made
    raise ValueError("keys must be distinct")
