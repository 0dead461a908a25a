"""Language identification for mixed-language texts.

A word is a run of letters in a single script. The script restricts the candidate languages to those written in it,
and naive Bayes over the word's character n-grams scores each candidate. The Viterbi algorithm then finds the best
label sequence for the words of a text, with a penalty for each language switch.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from sensorframe.functions.columns import ColumnOrName, to_column
from sensorframe.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_GAMMA,
    byte_lengths,
    slice_by_size,
    segment_offsets,
    segment_ids,
    segment_positions,
    iter_text_chunks,
)
from sensorframe.llm.documents import text_or_empty
from sensorframe.llm.runtime import (
    Batches,
    Columns,
    arrow_schema,
    map_batches,
    ship_library,
)

UNDETERMINED = "und"
# Caps the size of the broadcast model at 256 MB.
MAX_LANGUAGES = 512

# Unicode blocks by script, as inclusive code point ranges. All other letters fall into one catch-all script.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x02AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"
_N_SCRIPTS = len(SCRIPT_RANGES) + 2
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
# Layout of a language's count vector: hashed n-gram counts, then letter counts per script, then the document count.
_FIRST_SCRIPT_SLOT = 1 << _FEATURE_BITS
_N_SLOTS = _FIRST_SCRIPT_SLOT + _N_SCRIPTS + 1
# Minimum fraction of a language's letters that must be in a script for the language to count as written in it.
_MIN_SCRIPT_SHARE = 0.01
# Weight of the pooled n-gram distribution when smoothing each language's distribution.
_SMOOTHING = 0.01
# Caps a single word's evidence against a candidate language, so that a name or loanword does not start a new span.
_MAX_EVIDENCE = 8.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model. The prior, n-gram and script tables have one column per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    gram_scores: np.ndarray
    written_in: np.ndarray

    def identify(
        self,
        spark: SparkSession,
        text: ColumnOrName = "text",
        switch_penalty: float = 16.0,
    ) -> Column:
        """Return a struct column of ``lang``, ``score`` and ``spans``, based only on each row's full text.

        ``spans`` gives the ``start``, exclusive ``end`` (in code points) and ``lang`` of each single-language span.
        ``lang`` is the language with the most letters, with ties broken alphabetically. ``score`` is its fraction of
        the letters times its probability on those letters; letters in an unsupported script count for no language.
        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        ship_library(spark)
        model = spark.sparkContext.broadcast(self)
        result_type = pa.struct(arrow_schema(_RESULT_SCHEMA))
        chunk_bytes = 4 * CHUNK_BYTES // max(4, len(self.languages))

        def label(texts: pa.Array) -> pa.Array:
            slices = slice_by_size(byte_lengths(texts), chunk_bytes)
            return pa.array(
                [
                    row
                    for s in slices
                    for row in model.value.label(texts[s], switch_penalty)
                ],
                result_type,
            )

        # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it twice.
        return arrow_udf(label, _RESULT_SCHEMA).asNondeterministic()(
            to_column(text).cast("string")
        )

    def label(
        self, texts: pa.Array, switch_penalty: float
    ) -> Iterator[tuple[str, float, list]]:
        """Yield ``(lang, score, spans)`` for each text. This is the executor-side implementation of ``identify``."""
        words = _TokenizedTexts(texts)
        if not self.languages or not len(words.starts):
            yield from [(UNDETERMINED, 0.0, [])] * len(texts)
            return
        scores = self._word_scores(words)[words.numbers]
        text_offsets = segment_offsets(words.counts)
        scores[text_offsets[:-1][words.counts > 0]] += self.log_priors
        first_words, states = viterbi_spans(scores, words.counts, switch_penalty)

        lengths = words.ends - words.starts
        is_known = self.written_in.any(axis=1)[words.scripts][words.numbers]
        n_letters = np.add.reduceat(lengths, first_words)
        n_known = np.add.reduceat(lengths * is_known, first_words)
        span_scores = np.add.reduceat(scores, first_words, dtype=np.float64)
        starts = words.starts[first_words]
        ends = words.ends[np.append(first_words[1:], len(lengths)) - 1]
        spans = list(
            zip(
                starts.tolist(),
                ends.tolist(),
                [self.languages[state] for state in states],
                strict=True,
            )
        )
        span_offsets = np.searchsorted(first_words, text_offsets).tolist()
        for rows in map(slice, span_offsets[:-1], span_offsets[1:]):
            if not spans[rows]:
                yield UNDETERMINED, 0.0, []
                continue
            top_lang = np.bincount(states[rows], n_letters[rows]).argmax()
            is_top_lang = states[rows] == top_lang
            logits = span_scores[rows][is_top_lang].sum(axis=0)
            score = (
                n_known[rows][is_top_lang].sum()
                / n_letters[rows].sum()
                / np.exp(logits - logits[top_lang]).sum()
            )
            yield self.languages[top_lang], float(score), spans[rows]

    def _word_scores(self, words: _TokenizedTexts) -> np.ndarray:
        """Return each distinct word's log-likelihood per language, relative to its best candidate."""
        scores = np.zeros((len(words.scripts), len(self.languages)), np.float32)
        for features, n_features in words.grams():
            nonempty = np.flatnonzero(n_features)
            scores[nonempty] += np.add.reduceat(
                self.gram_scores[features], segment_offsets(n_features)[nonempty]
            )
        is_candidate = self.written_in[words.scripts]
        is_unknown_script = ~is_candidate.any(axis=1)
        scores[is_unknown_script], is_candidate[is_unknown_script] = 0, True
        max_scores = np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
        # Rescale, because each letter was counted once per n-gram length.
        return np.where(
            is_candidate,
            np.maximum((scores - max_scores) / _MAX_NGRAM_LENGTH, -_MAX_EVIDENCE),
            -np.inf,
        )


def fit_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    Each task pre-aggregates into fixed-size tables to keep the shuffle small. Labels whose texts contain no letters
    are dropped. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    labels = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    partial_counts = map_batches(
        labelled, _count_slots, "lang string, slot int, n long"
    )
    totals = partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((_N_SLOTS, len(labels)))
    label_ids = pc.index_in(totals["lang"], pa.array(labels, pa.string())).to_numpy()
    counts[totals["slot"].to_numpy(), label_ids] = totals["n"].to_numpy()

    valid_ids = np.flatnonzero(counts[:_FIRST_SCRIPT_SLOT].any(axis=0))
    ngram_counts, script_counts, doc_counts = np.split(
        counts[:, valid_ids], [_FIRST_SCRIPT_SLOT, _N_SLOTS - 1]
    )
    ngram_probs = ngram_counts / ngram_counts.sum(axis=0)
    pooled_probs = ngram_probs.sum(axis=1, keepdims=True) / max(
        1, len(valid_ids)
    ) + 1 / len(ngram_counts)
    return LanguageIdentifier(
        languages=tuple(labels[label_id] for label_id in valid_ids),
        log_priors=np.log(doc_counts[0] / doc_counts.sum()).astype(np.float32),
        gram_scores=np.log(ngram_probs + _SMOOTHING * pooled_probs).astype(np.float32),
        written_in=script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )


def viterbi_spans(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the concatenated word scores of several texts, returning each span's first word index and state."""
    # Order the words by position in their text, longest text first, so that each step is vectorised across texts.
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = segment_positions(lengths)
    step_offsets = segment_offsets(np.bincount(positions))
    rows = step_offsets[positions] + length_ranks[segment_ids(lengths)]
    lattice = np.empty_like(scores)
    lattice[rows] = scores
    prev_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for start, stop in zip(
        step_offsets[:-1].tolist(), step_offsets[1:].tolist(), strict=True
    ):
        step_scores = lattice[start:stop]
        step_scores += np.maximum(prev_scores[: stop - start], -penalty)
        step_scores -= np.maximum.reduce(step_scores, axis=1, keepdims=True)
        prev_scores = step_scores
    lattice = lattice[rows]

    # Backtrack: a path switches state at the last word where its state trails the best by more than the penalty.
    spans = []
    text_offsets = segment_offsets(lengths).tolist()
    for start, stop in zip(text_offsets[:-1], text_offsets[1:], strict=True):
        while stop > start:
            state = lattice[stop - 1].argmax()
            switch_points = np.flatnonzero(lattice[start:stop, state] < -penalty)
            stop = start + switch_points[-1] + 1 if len(switch_points) else start
            spans.append((stop, state))
    first_words, states = np.array(sorted(spans)).T
    return first_words, states


def _count_slots(batches: Batches) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(_N_SLOTS))
    for chunk in iter_text_chunks(batches):
        for lang in chunk["lang"].unique():
            words = _TokenizedTexts(chunk["text"].filter(pc.equal(chunk["lang"], lang)))
            counts = totals[lang.as_py()]
            word_freqs = np.bincount(words.numbers, minlength=len(words.scripts))
            for features, n_features in words.grams():
                counts += np.bincount(
                    features, np.repeat(word_freqs, n_features), _N_SLOTS
                )
            counts[_FIRST_SCRIPT_SLOT:-1] += np.bincount(
                words.scripts, word_freqs * words.lengths, _N_SCRIPTS
            )
            counts[-1] += len(words.counts)
    for lang, counts in totals.items():
        slots = np.flatnonzero(counts)
        yield {
            "lang": pa.repeat(lang, len(slots)),
            "slot": slots,
            "n": counts[slots].astype(np.int64),
        }


class _TokenizedTexts:
    """A batch of texts split into words.

    ``counts`` has one entry per text. ``starts``, ``ends`` and ``numbers`` have one per word, and ``numbers`` indexes
    the vocabulary of distinct lowercased words. ``lengths`` and ``scripts`` have one entry per vocabulary word.
    """

    def __init__(self, texts: pa.Array):
        script_table, lowercase_table = _build_unicode_tables()
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        )
        scripts = script_table.take(code_points)
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        is_word = scripts[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]

        text_starts = (
            segment_offsets(np.array([len(string) + 1 for string in strings])) + 1
        )
        self.counts = np.diff(np.searchsorted(starts, text_starts))
        base_offsets = np.repeat(text_starts[:-1], self.counts)
        self.starts = starts - base_offsets
        self.ends = ends - base_offsets

        letters = lowercase_table.take(code_points[scripts > 0])
        buffers = [
            None,
            pa.py_buffer(segment_offsets(ends - starts) * letters.itemsize),
            pa.py_buffer(letters),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        self.lengths = byte_lengths(encoded.dictionary) // letters.itemsize
        self._letters = np.frombuffer(
            encoded.dictionary.buffers()[2], letters.dtype, self.lengths.sum()
        )
        self.scripts = script_table[self._letters[segment_offsets(self.lengths)[:-1]]]

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, yield the hashed n-grams of the space-padded vocabulary words and the n-gram count per word."""
        padded = np.full(
            len(self._letters) + 2 * len(self.lengths), ord(" "), np.uint64
        )
        padded[np.arange(len(self._letters)) + 2 * segment_ids(self.lengths) + 1] = (
            self._letters
        )
        positions = segment_positions(self.lengths + 2)
        hashes = np.zeros_like(padded)
        for n in range(1, _MAX_NGRAM_LENGTH + 1):
            hashes = (np.roll(hashes, 1) + padded) * GOLDEN_GAMMA
            features = (hashes[positions >= n - 1] >> (64 - _FEATURE_BITS)).view(
                np.int64
            )
            yield features, np.maximum(self.lengths + 3 - n, 0)


@cache
def _build_unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to script ID (0 for non-letters) and to lowercase code point."""
    letters = [cp for cp in range(sys.maxunicode + 1) if chr(cp).isalpha()]
    blocks = np.full(sys.maxunicode + 1, _N_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            blocks[first : last + 1] = script_id
    script_table = np.zeros_like(blocks)
    lowercase_table = np.zeros(len(blocks), np.uint32)
    script_table[letters], lowercase_table[letters] = blocks[letters], [
        ord(chr(cp).lower()[0]) for cp in letters
    ]
    return script_table, lowercase_table
