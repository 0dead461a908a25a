"""Word shingling and exact Jaccard similarity between shingle sets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorframe.llm.arrays import (
    hash_strings,
    mix64,
    segment_offsets,
    segment_ids,
    segment_positions,
    split_words,
)

_MATRIX_COLUMNS = 4096


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, stored as one concatenated array plus the size of each set."""

    elements: np.ndarray
    sizes: np.ndarray

    def split(self, indices: np.ndarray) -> list["ShingleSets"]:
        """Split the sets into consecutive groups at the given row ``indices``."""
        return list(
            map(
                ShingleSets,
                np.split(self.elements, segment_offsets(self.sizes)[indices]),
                np.split(self.sizes, indices),
            )
        )


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct ``width``-word shingles after ASCII lowercasing. A shorter text is a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded = np.zeros(len(words.numbers) + width * len(texts), np.uint64)
    word_hashes = hash_strings(words.vocabulary)[words.numbers]
    padded[np.arange(len(word_hashes)) + width * segment_ids(words.counts)] = (
        word_hashes
    )
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        shingles = mix64(shingles + padded[shift : shift + len(shingles)])

    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    positions = segment_positions(n_shingles)
    offsets = segment_offsets(n_shingles)
    shingles = shingles[
        np.repeat(segment_offsets(words.counts + width)[:-1], n_shingles) + positions
    ]
    for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
        shingles[start:stop].sort()
    is_distinct = (positions == 0) | (shingles != np.roll(shingles, 1))
    return ShingleSets(
        shingles[is_distinct], np.diff(segment_offsets(is_distinct)[offsets])
    )


def find_similar_pairs(
    sets: ShingleSets, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs with Jaccard similarity of at least ``threshold_pct`` percent. Meant for a few hundred sets."""
    order = np.argsort(sets.elements)
    elements = sets.elements[order]
    set_ids = segment_ids(sets.sizes)[order]
    is_duplicate = np.append(False, elements[1:] == elements[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersection = np.zeros((len(sets.sizes), len(sets.sizes)), np.int64)
    n_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sets.sizes), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sets.sizes[:, None] + sets.sizes - intersection
    return np.nonzero(np.triu(100 * intersection >= threshold_pct * union, 1))
