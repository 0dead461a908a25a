"""Vectorised helpers for the texts, words and hashes of one Arrow batch."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Maximum bytes of text a task processes at once, to bound memory use. Only a single oversized text can exceed it.
CHUNK_BYTES = 4 * 1024 * 1024

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of the concatenated segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its own segment, for concatenated segments."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = segment_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``max_bytes`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]), max_bytes):
            yield batch[row_slice]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def unique_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unique values and inverse indices. Several times faster than ``np.unique`` for uniform uint64 hashes."""
    # A direct sort is much faster than argsort, so pack each value's index into its low bits.
    index_bits = len(hashes).bit_length()
    min_hash = hashes.min()
    scaled = (hashes - min_hash) << (
        64 - max(1, int(hashes.max() - min_hash).bit_length())
    )
    packed = scaled >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    packed.sort()
    order = packed.view(np.int64) & ((1 << index_bits) - 1)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        order = order[correction]
        sorted_hashes = sorted_hashes[correction]
    is_first = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], inverse


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute the 64-bit XXH3 hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of several texts: a vocabulary, flattened indices into it, and word counts per text."""

    vocabulary: pa.Array
    numbers: np.ndarray
    counts: np.ndarray

    def replaced_by(self, replacements: pa.ListArray) -> pa.ListArray:
        """Replace each word with its list and concatenate per text. ``replacements`` has one list per vocabulary word."""
        per_word = replacements.take(self.numbers)
        return pa.ListArray.from_arrays(
            per_word.offsets.take(segment_offsets(self.counts)), per_word.values
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_nonempty = (byte_lengths(encoded.dictionary) > 0)[indices]
    counts = np.diff(
        segment_offsets(is_nonempty)[
            segment_offsets(word_lists.value_lengths().to_numpy())
        ]
    )
    return EncodedWords(encoded.dictionary, indices[is_nonempty], counts)


class WordCache:
    """Size-bounded cache of token ids per word. Most words recur, so this avoids encoding them again."""

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = 32 * 1024 * 1024,
    ):
        self._encode, self._most_bytes = encode, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding any cache misses. ``words`` must be distinct."""
        words = words.cast(pa.string())
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._ids = pa.concat_arrays([self._ids, self._encode(cache_misses)])
            self._words = pa.concat_arrays([self._words, cache_misses])
        token_ids = self._ids.take(cache_indices)
        # Frequent words tend to be cached first, so evict the newer half.
        while self._words.nbytes + self._ids.nbytes > self._most_bytes:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return token_ids
