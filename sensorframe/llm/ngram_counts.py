"""Exact corpus-wide counts for the n-gram at every token position, without materialising one row per n-gram.

The corpus is stored in chunks of about a million tokens. For each order, every chunk computes partial counts of its
distinct n-grams, keyed by 64-bit hash. ``key_totals`` sums them across chunks and returns the totals to each chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
)

from sensorframe.llm.arrays import (
    CHUNK_BYTES,
    unique_hashes,
    hash_strings,
    mix64,
    segment_offsets,
    split_words,
    iter_text_chunks,
)
from sensorframe.llm.key_totals import (
    Exchange,
    KeyCounts,
    compress_integers,
    unpack_totals,
    unpack,
)
from sensorframe.llm.runtime import Batches, Columns, map_batches, map_groups, stored

# Words never contain a space, so a space is safe to use as the end-of-text token.
_END_TOKEN = " "
_CHUNK_SCHEMA = "doc_ids array<long>, roles array<byte>, lengths array<long>, vocabulary binary, tokens binary"


class TextRole(IntEnum):
    """The split a text belongs to. The training set consists of the tuning and retained texts."""

    SCORED_ONLY = 0
    TUNING = 1
    RETAINED = 2


@dataclass(frozen=True)
class CorpusTotals:
    """The text and token counts of a corpus subset, and the vocabulary size of the full training set."""

    n_texts: int
    n_tokens: int
    n_distinct: int


class TokenChunk:
    """The concatenated tokens of a batch of complete texts, each terminated by an end token."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.doc_ids = row["doc_ids"][0].values
        self.roles, self.lengths = (
            row[name][0].values.to_numpy() for name in ("roles", "lengths")
        )
        self.starts = segment_offsets(self.lengths)[:-1]
        self._vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), "<u8")
        self._tokens = unpack(row["tokens"][0].as_py())

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        if order == 1:
            keys, indices = unique_hashes(self._vocabulary)
            return keys, indices.take(self._tokens)
        keys = token_hashes = self._vocabulary.take(self._tokens)
        for _ in range(order - 1):
            keys = mix64(np.roll(keys, 1))
            keys[self.starts] = 0
            keys += token_hashes
        return unique_hashes(keys)


ChunkTask = Callable[[TokenChunk, list[np.ndarray], CorpusTotals], Columns]


@dataclass(frozen=True)
class CountedCorpus:
    """A tokenised corpus and its n-gram counts: row 0 covers all ``training`` texts, row 1 only the ``retained``."""

    chunks: DataFrame
    answers: list[DataFrame]
    training: CorpusTotals
    retained: CorpusTotals

    def map_all(self, func: ChunkTask, schema: str) -> DataFrame:
        """Apply ``func`` to each chunk, passing the training count of the n-gram at each token for every order."""
        return self._map(lambda df: df, 0, self.training, func, schema)

    def map_tuning(self, func: ChunkTask, schema: str) -> DataFrame:
        """Like ``map_all``, but only for the tuning texts, using counts that exclude them."""
        return self._map(
            lambda df: df.filter("source % 2 = 1"), 1, self.retained, func, schema
        )

    def _map(
        self,
        filter_fn: Callable,
        row: int,
        totals: CorpusTotals,
        func: ChunkTask,
        schema: str,
    ) -> DataFrame:
        orders = range(1, len(self.answers) + 1)

        def process_chunk(chunk_table: pa.Table, counts_table: pa.Table) -> Columns:
            chunk = TokenChunk(chunk_table)
            row_orders = counts_table["order"].to_numpy()
            counts = [
                unpack_totals(counts_table.filter(row_orders == n))[row][
                    chunk.ngrams(n)[1]
                ]
                for n in orders
            ]
            return func(chunk, counts, totals)

        counts_df = reduce(
            DataFrame.union,
            [self.answers[n - 1].withColumn("order", lit(n)) for n in orders],
        )
        return map_groups(
            process_chunk,
            schema,
            filter_fn(self.chunks).groupBy("source"),
            filter_fn(counts_df).groupBy("source"),
        )


def count_ngrams(texts: DataFrame, order: int, exchange: Exchange) -> CountedCorpus:
    """Count ASCII-lowercased n-grams up to ``order`` in a DataFrame of ``doc_id``, ``text`` and ``role``."""
    # Tuning texts are stored in separate chunks, which get odd IDs.
    chunk_id = 2 * monotonically_increasing_id() + (
        col("roles")[0] == int(TextRole.TUNING)
    ).cast("long")
    chunks = stored(
        map_batches(texts, _tokenise, _CHUNK_SCHEMA).withColumn("source", chunk_id),
        "chunks",
    )
    sizes = np.zeros((len(TextRole), 2), np.int64)
    by_role = chunks.select(inline(arrays_zip("roles", "lengths"))).groupBy("roles")
    for role, n_texts, n_tokens in by_role.agg(count("*"), F.sum("lengths")).collect():
        sizes[role] = n_texts, n_tokens

    counts = [
        exchange.totals(
            chunks, partial(_count_chunk_ngrams, order=n), sizes[:, 1].sum()
        )
        for n in range(1, order + 1)
    ]
    n_distinct = counts[0].agg(F.sum("n_counted")).first()[0] or 0
    training = sizes[TextRole.TUNING :].sum(axis=0).tolist()
    retained = sizes[TextRole.RETAINED].tolist()
    return CountedCorpus(
        chunks,
        counts,
        CorpusTotals(*training, n_distinct),
        CorpusTotals(*retained, n_distinct),
    )


def _tokenise(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_text_chunks(_split_tuning_rows(batches), 2 * CHUNK_BYTES):
        words = split_words(pc.ascii_lower(chunk["text"]))
        vocabulary = np.append(
            hash_strings(words.vocabulary), hash_strings(pa.array([_END_TOKEN]))
        )
        tokens = np.insert(
            words.numbers, np.cumsum(words.counts), len(words.vocabulary)
        )
        yield {
            "doc_ids": [chunk["doc_id"].to_pylist()],
            "roles": [chunk["role"].to_pylist()],
            "lengths": [words.counts + 1],
            "vocabulary": [vocabulary.astype("<u8").tobytes()],
            "tokens": [compress_integers(tokens)],
        }


def _split_tuning_rows(batches: Batches) -> Batches:
    for batch in batches:
        is_tuning = batch["role"].to_numpy() == TextRole.TUNING
        yield batch.filter(is_tuning)
        yield batch.filter(~is_tuning)


def _count_chunk_ngrams(row: pa.RecordBatch, order: int) -> KeyCounts:
    chunk = TokenChunk(row)
    keys, indices = chunk.ngrams(order)
    roles = np.repeat(chunk.roles, chunk.lengths)
    role_masks = roles >= TextRole.TUNING, roles == TextRole.RETAINED
    return KeyCounts(
        keys,
        np.stack(
            [np.bincount(indices[mask], minlength=len(keys)) for mask in role_masks]
        ),
    )
