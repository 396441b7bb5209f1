"""Words as 64-bit numbers, so that runs of words can be told apart with whole arrays at once."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

# Words whose numbers a worker keeps; when full, the table starts afresh.
KEPT_WORDS = 300_000


class WordIds(dict):
    """The number of each word (bytes), made on first use; ``scope`` keeps tables such as languages apart."""

    def __init__(self, scope: bytes = b""):
        super().__init__()
        self._scope = scope

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = number = xxhash.xxh3_64_intdigest(self._scope + word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(ids: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers, each to another one."""
    ids = (ids ^ (ids >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    ids = (ids ^ (ids >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ids ^ (ids >> np.uint64(32))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The numbers of runs made of a left and a right part."""
    return mixed(mixed(left) + right)


def totals(ids: Iterable[np.ndarray], counts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of several arrays in ascending order, each with the sum of its counts."""
    ids, counts = np.concatenate([np.empty(0, np.uint64), *ids]), np.concatenate([np.empty(0, np.int64), *counts])
    order = np.argsort(ids, kind="stable")
    ids, counts = ids[order], counts[order]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.empty(0, np.int64)
    return ids[starts], np.add.reduceat(counts, starts) if len(ids) else counts
