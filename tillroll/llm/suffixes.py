"""Sparse suffix arrays: suffix selection, bucket sorting and duplicate detection.

A *window* is any ``length`` consecutive bytes of a text. Its *seed* (minimizer) is the substring of
``SEED_BYTES`` with the smallest hash, and its *anchor* is where the seed starts. Equal windows have
their anchors at the same offset, so only suffixes that start at an anchor need sorting: about one
in 18 for 50-byte windows. Each stores just enough bytes on both sides to cover all its windows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.arrays import (
    flatten_binary_array,
    offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)

SEED_BYTES = 16
MAX_LENGTH = 255
# A suffix's document and anchor, and how many bytes before and from the anchor its windows cover.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("anchor", "<i4"),
        ("before", "u1"),
        ("after", "u1"),
    ]
)
# Suffixes are range-partitioned into buckets by their seed, then by a hash of their location.
RANGE_KEY_DTYPE = np.dtype(f"S{SEED_BYTES + 8}")

# Small enough for the working arrays to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 16
_POSITION_MASK = (1 << 20) - 1


@dataclass(frozen=True)
class Suffixes:
    """Anchored suffixes: their locations (``places``) and an anchor-aligned byte matrix."""

    places: np.ndarray
    content: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, rows: np.ndarray) -> "Suffixes":
        return Suffixes(self.places.take(rows), self.content.take(rows, axis=0))

    @property
    def length(self) -> int:
        """The window length in bytes."""
        return (self.content.shape[1] + SEED_BYTES) // 2

    @property
    def reach(self) -> int:
        """The anchor column index, which is also the maximum offset of an anchor in a window."""
        return self.length - SEED_BYTES

    @property
    def forward(self) -> np.ndarray:
        """The leading bytes of each suffix."""
        return self.content[:, self.reach :]

    @property
    def backward(self) -> np.ndarray:
        """The bytes up to the end of each seed, in reverse order."""
        return self.content[:, self.length - 1 :: -1]

    def has_window(self, anchor_offset: int) -> np.ndarray:
        """Flag suffixes that cover the window starting ``anchor_offset`` bytes before the anchor."""
        return (self.places["before"] >= anchor_offset) & (
            self.places["after"] >= self.length - anchor_offset
        )

    def place_hashes(self) -> np.ndarray:
        """Return a deterministic, pseudorandom hash of each suffix's location."""
        doc_hashes = splitmix64(self.places["doc_id"] ^ self.places["variant"])
        return splitmix64(doc_hashes + self.places["anchor"].astype(np.uint64))

    def range_keys(self) -> np.ndarray:
        """Return each suffix's range partitioning key, as ``RANGE_KEY_DTYPE``."""
        tiebreakers = self.place_hashes().astype(">u8").view(np.uint8).reshape(-1, 8)
        return (
            np.hstack([self.forward[:, :SEED_BYTES], tiebreakers])
            .view(RANGE_KEY_DTYPE)
            .ravel()
        )

    def pack(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Compress the locations, split into byte planes, and the content bytes in use."""
        byte_planes = self.places.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize).T
        content = self.content[_active_window_mask(self.places, self.length)]
        return compressor.compress(byte_planes.tobytes()), compressor.compress(content)

    @classmethod
    def unpack(
        cls, places: Sequence[bytes], content: Sequence[bytes], length: int
    ) -> "Suffixes":
        """Deserialize packed blocks into one batch of suffixes, zero-filling unused bytes."""
        decompress = zstandard.ZstdDecompressor().decompress
        byte_planes = [np.frombuffer(decompress(block), np.uint8) for block in places]
        location_bytes = b"".join(
            block.reshape(LOCATION_DTYPE.itemsize, -1).T.tobytes()
            for block in byte_planes
        )
        locations = np.frombuffer(location_bytes, LOCATION_DTYPE)
        active_mask = _active_window_mask(locations, length)
        matrix = np.zeros(active_mask.shape, np.uint8)
        matrix[active_mask] = np.frombuffer(
            b"".join(map(decompress, content)), np.uint8
        )
        return cls(locations, matrix)

    @classmethod
    def concatenate(cls, chunks: Sequence["Suffixes"]) -> "Suffixes":
        """Concatenate one or more batches of suffixes."""
        locations = np.frombuffer(
            b"".join(chunk.places for chunk in chunks), LOCATION_DTYPE
        )
        return cls(locations, np.concatenate([chunk.content for chunk in chunks]))


def anchored_suffixes(batch: pa.RecordBatch, length: int) -> Iterator[Suffixes]:
    """Yield suffixes covering every window in a batch of ``doc_id``, ``variant`` and ``text``."""
    content, text_offsets = flatten_binary_array(batch["text"])
    max_anchor_offset = length - SEED_BYTES
    contexts = sliding_window_view(
        np.pad(content, (max_anchor_offset, length)), max_anchor_offset + length
    )
    window_counts = np.maximum(np.diff(text_offsets) - length + 1, 0)
    run_lengths = np.column_stack(
        [window_counts, np.diff(text_offsets) - window_counts]
    ).ravel()
    crosses_boundary = np.repeat(
        np.tile([False, True], len(window_counts)), run_lengths
    )

    for start in range(0, len(content) - length + 1, _WINDOWS_PER_BATCH):
        anchors = _find_anchors(
            content[start : start + _WINDOWS_PER_BATCH + length - 1], length
        )
        anchors[crosses_boundary[start : start + len(anchors)]] = -1
        run_bounds = run_offsets(anchors)
        is_valid = anchors[run_bounds[:-1]] >= 0
        run_starts = run_bounds[:-1][is_valid]
        run_ends = run_bounds[1:][is_valid]
        run_anchors = anchors[run_starts]
        rows = np.searchsorted(text_offsets, start + run_anchors, "right") - 1
        locations = np.empty(len(run_anchors), LOCATION_DTYPE)
        locations["doc_id"] = batch["doc_id"].to_numpy()[rows]
        locations["variant"] = batch["variant"].to_numpy()[rows]
        locations["anchor"] = start + run_anchors - text_offsets[rows]
        locations["before"] = run_anchors - run_starts
        locations["after"] = run_ends - 1 + length - run_anchors
        yield Suffixes(locations, contexts[start + run_anchors])


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix.

    Rows are partitioned three ways on one 8-byte word, and only those equal to the pivot advance to
    the next word (Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings",
    1997). Each iteration partitions all unfinished segments at once.
    """
    num_rows = len(strings)
    words_per_row = -(-strings.shape[1] // 8)
    padded = np.zeros((num_rows, 8 * words_per_row), np.uint8)
    padded[:, : strings.shape[1]] = strings
    words = padded.view(">u8").T.astype(np.uint64, order="C").ravel()
    order = np.arange(num_rows)
    rng = np.random.default_rng(0)
    # A cursor is the position in ``words`` of the next word to compare in its row.
    cursors = np.arange(num_rows)
    starts = np.array([0])
    sizes = np.array([num_rows])
    while len(cursors):
        bounds, current = offsets(sizes), words.take(cursors)
        pivot = np.repeat(current[bounds[:-1] + rng.integers(sizes)], sizes)
        partitions = [
            np.flatnonzero(compare(current, pivot))
            for compare in (np.less, np.equal, np.greater)
        ]
        num_less, num_equal = (
            np.diff(np.searchsorted(partition, bounds)) for partition in partitions[:2]
        )
        cursors = np.concatenate(
            [
                cursors[partitions[0]],
                cursors[partitions[1]] + num_rows,
                cursors[partitions[2]],
            ]
        )
        starts = np.concatenate(
            [starts, starts + num_less, starts + num_less + num_equal]
        )
        sizes = np.concatenate([num_less, num_equal, sizes - num_less - num_equal])

        exhausted = cursors.take(offsets(sizes)[:-1], mode="clip") >= len(words)
        segment_done = (sizes <= 1) | exhausted
        row_done = np.repeat(segment_done, sizes)
        order[concat_ranges(starts[segment_done], sizes[segment_done])] = (
            cursors[row_done] % num_rows
        )
        cursors = cursors[~row_done]
        starts = starts[~segment_done]
        sizes = sizes[~segment_done]
    return order


def sort_and_split_duplicates(suffixes: Suffixes) -> tuple[Suffixes, np.ndarray]:
    """Sort a bucket and split off the locations that fully duplicate an earlier document's suffix."""
    extents = suffixes.places["before"], suffixes.places["after"]
    keys = np.column_stack(
        [suffixes.forward, suffixes.content[:, : suffixes.reach], *extents]
    )
    order = multikey_quicksort(keys)
    run_bounds = run_offsets(keys.view(f"S{keys.shape[1]}").ravel().take(order))
    doc_ids = suffixes.places["doc_id"][order]
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, run_bounds[:-1]), np.diff(run_bounds)
    )
    return suffixes[order[~is_duplicate]], suffixes.places.take(order[is_duplicate])


def find_repeated_windows(sorted_suffixes: Suffixes) -> np.ndarray:
    """Flag windows that also occur in an earlier document, indexed by anchor offset and suffix.

    Two suffixes share a window if they match far enough forwards and backwards. Match lengths come
    from the longest common prefix (LCP) of adjacent rows, sorted by forward and by reversed bytes.
    """
    is_duplicate = np.zeros((sorted_suffixes.reach + 1, len(sorted_suffixes)), bool)
    forward_lcp = _longest_match_lengths(sorted_suffixes.forward)
    rows = np.flatnonzero(forward_lcp >= SEED_BYTES)
    rows = rows[multikey_quicksort(sorted_suffixes[rows].backward)]
    rows = rows[
        forward_lcp[rows] + _longest_match_lengths(sorted_suffixes[rows].backward)
        >= sorted_suffixes.length + SEED_BYTES
    ]

    candidates = sorted_suffixes[rows]
    forward_rank = np.argsort(np.argsort(rows))
    backward_lcp = _common_prefix_lengths(candidates.backward)
    forward_lcp = _common_prefix_lengths(sorted_suffixes[np.sort(rows)].forward)
    for anchor_offset in range(sorted_suffixes.reach + 1):
        forward_groups = np.cumsum(
            forward_lcp < sorted_suffixes.length - anchor_offset
        )[forward_rank]
        backward_groups = np.cumsum(backward_lcp < SEED_BYTES + anchor_offset)
        window_rows = np.flatnonzero(candidates.has_window(anchor_offset))
        _, window_ids = np.unique(
            (backward_groups << 32 | forward_groups)[window_rows], return_inverse=True
        )
        doc_ids = candidates.places["doc_id"][window_rows]
        min_doc_ids = np.full(len(window_rows), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, doc_ids)
        is_duplicate[anchor_offset, rows[window_rows]] = (
            doc_ids > min_doc_ids[window_ids]
        )
    return is_duplicate


def _find_anchors(content: np.ndarray, length: int) -> np.ndarray:
    """Find each window's anchor by a sliding minimum over hashes with the position in the low bits."""
    words = np.ndarray(len(content) - 7, "<u8", content, strides=1) * 0x9E3779B97F4A7C15
    hashes = ((words[:-8] >> 32) ^ words[:-8] ^ (words[8:] >> 7)) * 0xBF58476D1CE4E5B9
    min_hashes = hashes.view(np.int64) & ~_POSITION_MASK | np.arange(len(hashes))
    covered = 1
    seeds_per_window = length - SEED_BYTES + 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes & _POSITION_MASK


def _active_window_mask(locations: np.ndarray, length: int) -> np.ndarray:
    columns = np.arange(SEED_BYTES - length, length)
    extents = np.arange(length + 1)[:, None]
    start_masks = columns >= -extents
    end_masks = columns < extents
    return start_masks.take(locations["before"], axis=0) & end_masks.take(
        locations["after"], axis=0
    )


def _common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the length of each row's common prefix with the previous row (the LCP array)."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def _longest_match_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the length of each sorted row's longest common prefix with any other row."""
    lcp = _common_prefix_lengths(strings)
    return np.maximum(lcp, np.roll(lcp, -1))
