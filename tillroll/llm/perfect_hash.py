"""A minimal perfect hash function and a compact count table indexed by it.

See Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017). Keys
are 128-bit hashes, given as rows of two 64-bit integers.
"""

from collections.abc import Mapping

import numpy as np

from tillroll.llm.arrays import offsets, splitmix64

# Bits allocated in a level per remaining key; all levels together take about 3.3 bits per key.
BITS_PER_KEY = 2


class PerfectHash:
    """Maps n distinct keys to 0..n-1 without storing them.

    Each level is a bit array with a bit set wherever exactly one key hashes. Colliding keys fall
    through to the next level. A key's index is its rank: the number of set bits before its own.
    """

    def __init__(self, levels: np.ndarray, marks: np.ndarray) -> None:
        self.levels = levels
        self.marks = marks
        self._marks_before = offsets(np.bitwise_count(marks))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            width = 64 * (BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _positions(keys, len(levels), width)
            levels.append(np.bincount(positions, minlength=width) == 1)
            keys = keys[~levels[-1][positions]]
        bitmap = b"".join(
            np.packbits(level, bitorder="little").tobytes() for level in levels
        )
        return cls(
            np.array([len(level) for level in levels], "<i8"),
            np.frombuffer(bitmap, "<u8"),
        )

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (width, start) in enumerate(
            zip(self.levels.tolist(), offsets(self.levels))
        ):
            word_index, bit_index = np.divmod(
                start + _positions(keys[pending], level, width), 64
            )
            words = self.marks[word_index]
            bit_mask = np.uint64(1) << bit_index.astype(np.uint64)
            ranks = self._marks_before[word_index] + np.bitwise_count(
                words & (bit_mask - 1)
            )
            is_set = (words & bit_mask) != 0
            indices[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return indices


class CountTable:
    """Maps keys to counts, using about ten bytes per key.

    The second half of each key is stored as a fingerprint, which is used to reject unknown keys.
    """

    FIELDS = ("levels", "marks", "fingerprints", "counts")

    def __init__(self, serialized: Mapping[str, bytes]) -> None:
        self.number_of = PerfectHash(
            np.frombuffer(serialized["levels"], "<i8"),
            np.frombuffer(serialized["marks"], "<u8"),
        )
        self.fingerprints = np.frombuffer(serialized["fingerprints"], "<i8")
        count_width = len(serialized["counts"]) // len(self.fingerprints)
        self.counts = np.frombuffer(serialized["counts"], f"<u{count_width}")

    @classmethod
    def pack(cls, keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
        """Build a table for one or more distinct keys and return its serialized ``FIELDS``."""
        perfect_hash = PerfectHash.build(keys)
        order = np.argsort(perfect_hash(keys))
        downcast_counts = counts[order].astype(np.min_scalar_type(counts.max()))
        arrays = (
            perfect_hash.levels,
            perfect_hash.marks,
            keys[order, 1],
            downcast_counts,
        )
        return {name: array.tobytes() for name, array in zip(cls.FIELDS, arrays)}

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's count, or 0 for a key that isn't in the table."""
        indices = self.number_of(keys)
        is_present = (indices >= 0) & (self.fingerprints[indices] == keys[:, 1])
        return np.where(is_present, self.counts[indices].astype(np.int64), 0)


def _positions(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    hashes = splitmix64(keys[:, 0].astype(np.uint64) ^ splitmix64(keys[:, 1] + level))
    return (hashes % width).astype(np.int64)
