"""Bloom filter for pruning large rows before a shuffle when few of them have a match in the join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    bitwise_not,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Caps the broadcast filter at 64 MB. Having far more keys than words only raises the false positive rate.
_MOST_WORDS = 1 << 23
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class BloomFilter:
    """Membership test with no false negatives and few false positives. Call it on a column of the keys' type."""

    words: Broadcast
    n_words: int

    def __call__(self, key: Column) -> Column:
        words = self.words

        @arrow_udf("long")
        def lookup_words(word_indices: pa.Array) -> pa.Array:
            return pa.array(words.value[word_indices.to_numpy()])

        return (
            bitwise_not(lookup_words(_word_index(key, self.n_words))).bitwiseAND(
                _bit_mask(key)
            )
            == 0
        )

    def probe(self, key: Column) -> Column:
        """Return the key's word index and bit mask as the struct that ``admits`` expects."""
        return struct(
            _word_index(key, self.n_words).alias("word"), _bit_mask(key).alias("bits")
        )

    def admits(self, probes: pa.StructArray) -> np.ndarray:
        """Test membership inside a task that already runs Python, avoiding a second Python worker."""
        word_indices, masks = (field.to_numpy() for field in probes.flatten())
        return (~self.words.value[word_indices] & masks) == 0


def build_bloom_filter(keys: DataFrame, name: str) -> BloomFilter:
    """Build a Bloom filter from the column ``name`` of a materialized DataFrame."""
    n_words = min(_MOST_WORDS, keys.count() // _KEYS_PER_WORD + 1)
    key = col(name)
    masks = (
        keys.groupBy(_word_index(key, n_words).alias("word"))
        .agg(bit_or(_bit_mask(key)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return BloomFilter(keys.sparkSession.sparkContext.broadcast(words), n_words)


def _word_index(key: Column, n_words: int) -> Column:
    return pmod(xxhash64(key), lit(n_words))


def _bit_mask(key: Column) -> Column:
    key_hash = F.hash(key)
    mask = lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_position = shiftright(key_hash, 6 * i).bitwiseAND(63)
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_position)
        )
    return mask
