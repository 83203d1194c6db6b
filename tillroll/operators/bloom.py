"""A Bloom filter stored in a small table, used to prune rows before a shuffle join.

Each table row is a page of 64-bit words. A key's hash selects one word and a few bits within it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, expr, shiftrightunsigned

from tillroll.scratch import materialize

# Gives a false positive rate of about 0.5%.
BITS_PER_KEY = 16
# Capped because the filter is broadcast. Beyond 33 million keys the false positive rate rises.
MAX_FILTER_BYTES = 64 << 20

_WORDS_PER_PAGE = 32
# Hash bits 0-23 select the bit positions, bits 24-31 the word, and the upper 32 bits the page.
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in range(0, 24, 6)
)
_WORD = f"int(pmod(shiftright(_hash, 24), {_WORDS_PER_PAGE}))"


class BloomFilter:
    """A Bloom filter over the 64-bit ``key_hash`` of ``keys``, sized for ``count`` rows."""

    def __init__(self, keys: DataFrame, key_hash: Column, count: int) -> None:
        size_bytes = min(count * BITS_PER_KEY / 8, MAX_FILTER_BYTES)
        num_pages = max(1, math.ceil(size_bytes / (8 * _WORDS_PER_PAGE)))
        page = shiftrightunsigned(key_hash, 32) % num_pages
        self._place = key_hash.alias("_hash"), page.alias("_page")
        words = [
            expr(f"bit_or(if(_word = {n}, _bits, 0L))") for n in range(_WORDS_PER_PAGE)
        ]
        self._pages = materialize(
            keys.select(*self._place)
            .repartition("_page")
            .selectExpr("_page", f"{_WORD} AS _word", f"{_BITS} AS _bits")
            .groupBy("_page")
            .agg(array(*words).alias("_words"))
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        joined = rows.select("*", *self._place).join(
            broadcast(self._pages), "_page", "left"
        )
        may_match = expr(f"(({_BITS}) & ~_words[{_WORD}]) <=> 0L")
        temp_cols = "_hash", "_page", "_words"
        return joined.filter(may_match).drop(*temp_cols), joined.filter(
            ~may_match
        ).drop(*temp_cols)
