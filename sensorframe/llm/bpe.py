"""Byte-level byte-pair encoding (BPE) and decoding, run as DuckDB queries within each Spark partition.

No shuffle is needed. Each task splits its texts into words, expands the distinct uncached words to one row per byte,
and runs a recursive query that joins those rows with the merge table until no mergeable pair remains.
"""

import base64
from collections.abc import Iterator
from functools import cached_property, lru_cache, partial
from pathlib import Path

import ahocorasick
import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sensorframe.llm.arrays import (
    WordCache,
    EncodedWords,
    byte_lengths,
    slice_by_size,
    segment_offsets,
    segment_ids,
    segment_positions,
    iter_text_chunks,
)
from sensorframe.llm.documents import select_text_columns
from sensorframe.llm.runtime import Batches, Columns, map_batches

# The split pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LONG_WORD_BYTES = 128
_MAX_ROWS_PER_QUERY = 250_000

# Each row holds a token and the next token. When a pair is merged, its second row is kept because that row references
# the token after the pair.
_MERGE_LEFTMOST_PAIR_SQL = """
    SELECT word,
           CASE WHEN place > spot THEN place - 1 ELSE place END,
           CASE WHEN place = spot + 1 THEN merged ELSE token END,
           CASE WHEN place = spot - 1 THEN merged ELSE follower END,
           spot IS NULL
    FROM tokens LEFT JOIN (
        SELECT word, min(rank) AS merged, (min((rank::BIGINT << 32) + place) & 4294967295)::INTEGER AS spot
        FROM tokens JOIN merges USING (token, follower)
        GROUP BY word
    ) USING (word)
    WHERE NOT finished AND place IS DISTINCT FROM spot
"""

# One merge per iteration is quadratic in the word length. In a trained vocabulary, however, a merge only enables
# higher ranks, and no token in a word is longer than the word's ``reach``. A pair with no lower rank within that
# distance is therefore guaranteed to be merged, so all such pairs can be merged at once. In a run of identical pairs,
# every other pair is merged as soon as the first one is safe to merge.
_MERGE_SAFE_PAIRS_SQL = """
    WITH pairs AS (
        SELECT word, place, token, reach, rank, (rank = min(rank) OVER within_reach) IS TRUE AS is_lowest,
               (rank = lag(rank) OVER within_reach) IS TRUE AS repeats
        FROM tokens LEFT JOIN merges USING (token, follower)
        WHERE NOT finished
        WINDOW within_reach AS (PARTITION BY word ORDER BY place ROWS BETWEEN reach PRECEDING AND reach FOLLOWING)
    ), marked AS (
        SELECT *, max(CASE WHEN repeats THEN -1 ELSE place END) OVER so_far AS run_start,
               max(CASE WHEN is_lowest THEN -1 ELSE place END) OVER so_far < run_start
                   AND (place - run_start) % 2 = 0 AS contracts,
               count(rank) OVER (PARTITION BY word) = 0 AS finished
        FROM pairs WINDOW so_far AS (PARTITION BY word ORDER BY place ROWS UNBOUNDED PRECEDING)
    ), contracted AS (
        SELECT word, place, CASE WHEN contracts THEN rank ELSE token END AS token, reach, finished
        FROM marked QUALIFY NOT lag(contracts, 1, false) OVER (PARTITION BY word ORDER BY place)
    )
    SELECT word, (row_number() OVER in_word - 1)::INTEGER, token, lead(token, 1, -1) OVER in_word, reach, finished
    FROM contracted WINDOW in_word AS (PARTITION BY word ORDER BY place)
"""

_FIXPOINT_SQL_TEMPLATE = """
    WITH RECURSIVE tokens AS (SELECT *, false AS finished FROM given UNION ALL ({step}))
    SELECT word, place, token FROM tokens WHERE finished
"""

_WHOLE_TOKEN_LOOKUP_SQL = (
    "SELECT word, 0 AS place, token FROM given JOIN vocabulary USING (bytes)"
)

_DECODE_SQL = """
    SELECT text, unhex(string_agg(digits, '' ORDER BY place)) AS bytes, count(*) AS n_known
    FROM given JOIN vocabulary USING (token)
    GROUP BY text
"""


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text. Each match of ``pattern`` is encoded independently.

    ``ranks_path`` is a rank file (one base64 token and its rank per line) that must be readable by every executor.
    There are no special tokens. A null or empty text yields no ids. Each input row produces one output row, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """
    encode_fn = partial(_encode_batches, ranks_path=ranks_path, pattern=pattern)
    return map_batches(
        select_text_columns(docs), encode_fn, "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes, which are null if ``ids`` is null or has a null or unknown id."""
    ids_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return map_batches(
        ids_df,
        partial(_decode_batches, ranks_path=ranks_path),
        "doc_id long, decoded binary",
    )


def encode_and_decode(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in one pass, to check that a vocabulary round-trips a corpus losslessly."""

    def round_trip(batches: Batches) -> Iterator[Columns]:
        return _decode_batches(
            _encode_batches(batches, ranks_path, pattern), ranks_path
        )

    return map_batches(
        select_text_columns(docs),
        round_trip,
        "doc_id long, ids array<int>, decoded binary",
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file into a mapping from token to rank. A token's rank is also its id."""
    fields = Path(path).read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }


def _encode_batches(
    batches: Batches, ranks_path: str, pattern: str
) -> Iterator[Columns]:
    find_words = regex.compile(pattern).findall
    for chunk in iter_text_chunks(batches):
        matches = [
            pa.array(find_words(text), pa.string())
            for text in chunk["text"].to_pylist()
        ]
        dict_encoded = pa.concat_arrays(matches).dictionary_encode()
        words = EncodedWords(
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy(),
            np.array([len(doc_words) for doc_words in matches]),
        )
        yield {
            "doc_id": chunk["doc_id"],
            "ids": words.replaced_by(
                _get_codec(ranks_path).words.ids_of(words.vocabulary)
            ),
        }


def _decode_batches(
    batches: Iterator[pa.RecordBatch | Columns], ranks_path: str
) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in slice_by_size(
            batch["ids"].value_lengths().fill_null(0).to_numpy(), _MAX_ROWS_PER_QUERY
        ):
            ids = batch["ids"][row_slice]
            yield {
                "doc_id": batch["doc_id"][row_slice],
                "ids": ids,
                "decoded": _get_codec(ranks_path).decode(ids),
            }


class _Codec:
    """BPE encoder and decoder backed by an in-process database holding one vocabulary and its merge table."""

    def __init__(self, ranks_path: str):
        ranks = read_ranks(ranks_path)
        self.words = WordCache(self._encode_words)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._query(
            "CREATE TABLE vocabulary AS SELECT token, bytes, hex(bytes) AS digits FROM given",
            token=np.array(list(ranks.values()), np.int32),
            bytes=list(ranks),
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        token, next_token, rank = np.array(merges, np.int32).reshape(-1, 3).T
        self._query(
            "CREATE TABLE merges AS FROM given",
            token=token,
            follower=next_token,
            rank=rank,
        )

    def decode(self, ids: pa.ListArray) -> list[bytes | None]:
        lengths = ids.value_lengths().to_pylist()
        text_ids = segment_ids(np.array([length or 0 for length in lengths]))
        result = self._query(
            _DECODE_SQL,
            text=text_ids,
            place=np.arange(len(text_ids), dtype=np.int32),
            token=ids.flatten(),
        )
        decoded = [b"" if length == 0 else None for length in lengths]
        for text_id, content, n_known in zip(*result.to_pydict().values(), strict=True):
            decoded[text_id] = content if n_known == lengths[text_id] else None
        return decoded

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words, lengths = words.cast(pa.binary()), byte_lengths(words)
        word_ids = np.arange(len(words), dtype=np.int32)
        results = [self._query(_WHOLE_TOKEN_LOOKUP_SQL, word=word_ids, bytes=words)]
        unmatched = np.setdiff1d(
            word_ids[lengths > 0], results[0]["word"].to_numpy(), assume_unique=True
        )
        is_long = lengths[unmatched] > _LONG_WORD_BYTES
        for merge_fn, indices in (
            (self._contract_short, unmatched[~is_long]),
            (self._contract_long, unmatched[is_long]),
        ):
            results += [
                merge_fn(words.take(indices[chunk]), indices[chunk])
                for chunk in slice_by_size(lengths[indices], _MAX_ROWS_PER_QUERY)
            ]

        token_word_ids, positions, tokens = (
            values.to_numpy() for values in pa.concat_tables(results).columns
        )
        offsets = segment_offsets(np.bincount(token_word_ids, minlength=len(words)))
        ids = np.empty_like(tokens)
        ids[offsets[token_word_ids] + positions] = tokens
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _contract_short(self, words: pa.Array, word_ids: np.ndarray) -> pa.Table:
        return self._query(
            _FIXPOINT_SQL_TEMPLATE.format(step=_MERGE_LEFTMOST_PAIR_SQL),
            **self._spell(words, word_ids),
        )

    def _contract_long(self, words: pa.Array, word_ids: np.ndarray) -> pa.Table:
        occurrences = (
            self._token_finder.iter(word.decode("latin-1"))
            for word in words.to_pylist()
        )
        max_token_lengths = np.array(
            [max(length for _, length in matches) for matches in occurrences], np.int32
        )
        columns = self._spell(words, word_ids) | {
            "reach": np.repeat(max_token_lengths, byte_lengths(words))
        }
        return self._query(
            _FIXPOINT_SQL_TEMPLATE.format(step=_MERGE_SAFE_PAIRS_SQL), **columns
        )

    def _spell(self, words: pa.Array, word_ids: np.ndarray) -> dict[str, np.ndarray]:
        """Expand the words to one row per byte."""
        lengths = byte_lengths(words)
        tokens = self._byte_tokens[
            np.frombuffer(words.buffers()[2], np.uint8, lengths.sum())
        ]
        next_tokens = np.roll(tokens, -1)
        next_tokens[np.cumsum(lengths) - 1] = -1
        token_word_ids = np.repeat(word_ids, lengths)
        positions = segment_positions(lengths).astype(np.int32)
        return {
            "word": token_word_ids,
            "place": positions,
            "token": tokens,
            "follower": next_tokens,
        }

    @cached_property
    def _token_finder(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for (token,) in self._database.sql("SELECT bytes FROM vocabulary").fetchall():
            automaton.add_word(token.decode("latin-1"))
        automaton.make_automaton()
        return automaton

    def _query(self, statement: str, **columns: object) -> pa.Table | None:
        self._database.register("given", pa.table(columns))
        try:
            result = self._database.sql(statement)
            return None if result is None else result.to_arrow_table()
        finally:
            self._database.unregister("given")


_get_codec = lru_cache(maxsize=1)(_Codec)
