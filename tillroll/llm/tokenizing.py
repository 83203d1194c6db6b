"""Convert texts to token ids with a ``tokenizers`` file, encoding each distinct word once."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillroll.llm.arrays import build_binary_array, flatten_binary_array, offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_DEFINITION_BYTES = 64 << 20
# Together these limit each worker's word cache to about 100 MB.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 32

_WORDS_PER_CALL = 512
_PUNCTUATION = np.isin(np.arange(256), list(b".,:;!?"))
_ASCII_LETTERS = np.array([code < 0x80 and chr(code).isalpha() for code in range(256)])
# Every UTF-8 whitespace character starts with a byte up to 0x20, or with one of these four.
_NON_WHITESPACE_BYTES = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
# If encoding this word by word changes its token ids, the encoder falls back to whole texts.
_PROBE_TEXT = (
    "It's one of the  best,\n isn't it?\n\nYes: 12 345.\tÉté . 日本 語 (a.b) end.\n "
)


@dataclass(frozen=True)
class Tokenization:
    """Tokenizer configuration: a ``tokenizers`` JSON file and the end-of-document token id.

    No other special tokens are added. Special token strings within a text are encoded as their
    special ids, unless ``specials_as_text`` is set.
    """

    file: str
    end_id: int = 0
    specials_as_text: bool = False

    @classmethod
    def named(cls, name: str, folder: str | None = None) -> "Tokenization":
        """Create a configuration for the file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
        return cls(os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name))

    def largest_id(self) -> int:
        """Return the largest possible token id."""
        return max(self.end_id, *Tokenizer.from_file(self.file).get_vocab().values())

    def distribute(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast the tokenizer and return a getter for a per-worker encoder reused across tasks."""
        if os.path.getsize(self.file) > MAX_DEFINITION_BYTES:
            raise ValueError(f"{self.file} is too large for a tokenizer")
        definition = Path(self.file).read_text(encoding="utf-8")
        broadcast_state = spark.sparkContext.broadcast(
            SimpleNamespace(definition=definition, encoder=None)
        )
        options = self.end_id, self.specials_as_text

        def get_encoder():
            state = broadcast_state.value
            state.encoder = state.encoder or Encoder(state.definition, *options)
            return state.encoder

        return get_encoder


class Encoder:
    """Tokenizer wrapper that caches token ids per word without changing the output."""

    def __init__(
        self, definition: str, end_id: int = 0, specials_as_text: bool = False
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._end_id = end_id
        self._known: dict[bytes, bytes] = {}
        self.by_word = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self.by_word = self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == [
            *expected_ids,
            end_id,
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        content, text_offsets = flatten_binary_array(texts)
        word_boundaries = (
            _find_word_boundaries(content, text_offsets)
            if self.by_word
            else np.unique(text_offsets)
        )
        words = build_binary_array(content, word_boundaries).dictionary_encode()
        encodings = pa.array(
            self._spell(words.dictionary.to_numpy(False)), pa.large_binary()
        )
        id_bytes, word_offsets = flatten_binary_array(encodings.take(words.indices))
        token_offsets = (
            word_offsets[np.searchsorted(word_boundaries, text_offsets)] // 4
        )
        return np.insert(
            id_bytes.view("<u4"), token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _spell(self, words: np.ndarray) -> list[bytes]:
        """Return each word's token ids as bytes, tokenizing only cache misses."""
        encodings = list(map(self._known.get, words))
        cache_misses = [
            index for index, encoding in enumerate(encodings) if encoding is None
        ]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, encoding in zip(indices, self._tokenize(words[indices])):
                encodings[index] = encoding
                if len(words[index]) <= MAX_CACHED_WORD_BYTES:
                    self._known[words[index]] = encoding
        if len(self._known) > MAX_CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            self._known = dict(islice(self._known.items(), MAX_CACHED_WORDS * 3 // 4))
        return encodings

    def _tokenize(self, words: np.ndarray) -> np.ndarray:
        encoding = self._tokenizer.encode(
            [word.decode() for word in words],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(words)
        )
        return build_binary_array(
            np.array(encoding.ids, "<u4"), offsets(token_counts)
        ).to_numpy(False)


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find offsets that no token crosses: before a word's leading space or trailing punctuation."""
    is_boundary = np.zeros(len(content) + 1, bool)
    candidates = np.flatnonzero(content[:-1] < ord("A"))
    is_leading_space = (content[candidates] == ord(" ")) & _NON_WHITESPACE_BYTES[
        content[candidates + 1]
    ]
    is_trailing_punctuation = (
        _PUNCTUATION[content[candidates]] & _ASCII_LETTERS[content[candidates - 1]]
    )
    is_boundary[candidates] = is_leading_space | is_trailing_punctuation
    # Don't split at a text's last byte, since the lookahead byte belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
