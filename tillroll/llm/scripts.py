"""Word segmentation, Unicode script detection and hashed character n-gram features."""

import unicodedata

import numpy as np

from tillroll.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    offsets,
    splitmix64,
)

# The Unicode blocks of each script, as inclusive ranges of code points.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3347F)],
}
# Script names indexed by ID. Combining marks have no script (ID 0); unlisted letters are "Other".
SCRIPTS = ("Mark", *SCRIPT_RANGES, "Other")
FEATURE_BITS = 17

# Exclusive upper bound on the code points of letters.
_ALPHABET_END = 0x34000
_SCRIPT_SHIFT = 24
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_alphabet() -> np.ndarray:
    """Build a lookup table from code point to bit-packed script ID and lowercase code point.

    Characters other than letters and combining marks map to 0.
    """
    script_ids = np.full(_ALPHABET_END + 1, SCRIPTS.index("Other"), np.uint32)
    for name, blocks in SCRIPT_RANGES.items():
        for first, last in blocks:
            script_ids[first : last + 1] = SCRIPTS.index(name)
    characters = list(map(chr, range(len(script_ids))))
    categories = np.array(list(map(unicodedata.category, characters)), "U1")
    lower = np.array(list(map(str.lower, characters)), "U1").view(np.uint32)
    return np.select(
        [categories == "L", categories == "M"],
        [script_ids << _SCRIPT_SHIFT | lower, lower],
    )


class Words:
    """A batch of texts segmented into words: single-script runs of letters and combining marks.

    ``text_bounds`` holds the offsets of each text's words, ``starts`` and ``ends`` hold each word's
    code point offsets within its text, and ``entries`` holds its vocabulary index. Everything else,
    such as ``scripts`` and ``letters`` (the letter count), is computed once per vocabulary entry.
    """

    def __init__(self, texts: list[str], alphabet: np.ndarray) -> None:
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        codes = alphabet.take(code_points, mode="clip")
        in_word = codes > 0
        script = (codes >> _SCRIPT_SHIFT).astype(np.uint8)
        script_changed = (
            (script[1:] != script[:-1]) & (script[1:] > 0) & (script[:-1] > 0)
        )
        starts = np.flatnonzero(in_word[1:] & ~in_word[:-1] | script_changed)
        lengths = np.flatnonzero(in_word[:-1] & ~in_word[1:] | script_changed) - starts

        text_starts = offsets([len(text) + 1 for text in texts])
        self.text_bounds = np.searchsorted(starts, text_starts)
        self.starts = starts - np.repeat(text_starts[:-1], np.diff(self.text_bounds))
        self.ends = self.starts + lengths

        vocabulary = build_binary_array(
            codes[in_word], offsets(lengths)
        ).dictionary_encode()
        self.entries = vocabulary.indices.to_numpy().astype(np.intp)
        vocabulary_bytes, byte_offsets = flatten_binary_array(vocabulary.dictionary)
        self._codes = vocabulary_bytes.view(np.uint32)
        self._bounds = byte_offsets // 4
        script = self._codes >> _SCRIPT_SHIFT
        self.scripts = np.maximum.reduceat(script, self._bounds[:-1])
        self.letters = self.sum_by_entry(script > 0)

    def ngrams(self) -> list[np.ndarray]:
        """Return the hashed n-grams of 1 to 4 characters around each vocabulary character.

        N-grams are zero-padded at word boundaries, so they also capture prefixes and suffixes.
        """
        prev_codes = np.roll(self._codes, 1)
        prev_codes[self._bounds[:-1]] = 0
        next_codes = self._following(self._codes)
        features = []
        hashes = np.zeros(len(self._codes), np.uint64)
        for codes in self._codes, next_codes, prev_codes, self._following(next_codes):
            hashes = ((hashes >> 29) + hashes + codes + 1) * _MULTIPLIER
            features.append((hashes >> (64 - FEATURE_BITS)).astype(np.intp))
        return features

    def ends_new_phrase(self, length: int) -> np.ndarray:
        """Flag each word that ends the first occurrence of a ``length``-word n-gram in its text."""
        text_ids = np.repeat(
            np.arange(len(self.text_bounds) - 1), np.diff(self.text_bounds)
        )
        positions = np.arange(len(text_ids)) - self.text_bounds[text_ids]
        ngram_hashes = text_ids
        for lag in range(length):
            lagged_entries = np.where(
                positions >= lag, np.roll(self.entries, lag) + 1, 0
            )
            ngram_hashes = splitmix64(ngram_hashes) + lagged_entries.astype(np.uint64)
        is_first_occurrence = np.zeros(len(ngram_hashes), bool)
        is_first_occurrence[np.unique(ngram_hashes, return_index=True)[1]] = True
        return is_first_occurrence

    def sum_by_entry(self, values: np.ndarray) -> np.ndarray:
        """Sum per-character values along the last axis for each vocabulary entry."""
        return np.add.reduceat(values, self._bounds[:-1], axis=-1)

    def repeat_by_character(self, values: np.ndarray) -> np.ndarray:
        """Repeat each vocabulary entry's value once per character in the entry."""
        return np.repeat(values, np.diff(self._bounds))

    def _following(self, codes: np.ndarray) -> np.ndarray:
        shifted = np.roll(codes, -1)
        shifted[self._bounds[1:] - 1] = 0
        return shifted
