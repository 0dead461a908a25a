"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sensorframe.llm.arrays import (
    WordCache,
    byte_lengths,
    slice_by_size,
    segment_offsets,
    segment_ids,
    segment_positions,
    split_words,
    iter_text_chunks,
)
from sensorframe.llm.documents import select_text_columns
from sensorframe.llm.runtime import Batches, Columns, map_batches

# The tokenizer holds a few hundred bytes per token in a batch, so keep batches small to limit memory use.
_ENCODE_BATCH_BYTES = 64 * 1024


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    ``tokenizer_path`` must be a ``tokenizers`` JSON file readable by every executor. The output columns are
    ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text produces one piece containing only ``end_id``.
    Every row is tokenized, including duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """
    split_fn = partial(
        _split_into_pieces,
        tokenizer_path=tokenizer_path,
        capacity=capacity,
        end_id=end_id,
    )
    return map_batches(
        select_text_columns(docs_df),
        split_fn,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _Encoder:
    """Tokenizer wrapper that caches encodings per word if whitespace is dropped, and otherwise encodes whole texts."""

    def __init__(self, path: str):
        # Default to a single thread, since Spark allocates the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_each)
        sample = pa.array([" of the  same,\n\tkind 1 2 . . "])
        self._drops_white_space = self._encode_by_word(sample).equals(
            self._encode_each(sample)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._encode_by_word(texts)
            if self._drops_white_space
            else self._encode_each(texts)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        return words.replaced_by(self._cache.ids_of(words.vocabulary))

    def _encode_each(self, strings: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = (
            encode(strings[batch_slice].to_numpy(False).tolist())
            for batch_slice in slice_by_size(byte_lengths(strings), _ENCODE_BATCH_BYTES)
        )
        return pa.concat_arrays(
            [
                pa.array([encoding.ids for encoding in batch], pa.list_(pa.int32()))
                for batch in batches
            ]
        )


_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _split_into_pieces(
    batches: Batches, tokenizer_path: str, capacity: int, end_id: int
) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        encoded = _get_encoder(tokenizer_path).encode(chunk["text"])
        n_tokens = encoded.value_lengths().to_numpy() + 1
        ids = np.insert(
            encoded.flatten().to_numpy(), segment_offsets(n_tokens - 1)[1:], end_id
        ).astype("<u4")
        n_pieces = -(-n_tokens // capacity)
        doc_indices = segment_ids(n_pieces)
        piece_indices = segment_positions(n_pieces)
        piece_lengths = np.minimum(
            capacity, n_tokens[doc_indices] - piece_indices * capacity
        )
        buffers = [
            None,
            pa.py_buffer(segment_offsets(piece_lengths) * ids.itemsize),
            pa.py_buffer(ids),
        ]
        yield {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_indices), buffers
            ),
        }
