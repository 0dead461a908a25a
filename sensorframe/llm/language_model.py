"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Starting from the uniform distribution, each order interpolates its maximum-likelihood estimate with the order below:

    P_n(word | context) = w * count(context word) / count(context) + (1 - w) * P_(n-1)(word | shorter context)

The weight ``w`` depends on the order and on the context's frequency bucket. The weights are fitted by
expectation-maximisation on a tuning set, a fraction of the training texts that is held out from the counts. Scoring
then uses the counts from all training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, floor, lit, log2, pmod, when

from sensorframe.llm.documents import text_hash, select_text_columns
from sensorframe.llm.key_totals import Exchange
from sensorframe.llm.ngram_counts import (
    TokenChunk,
    CountedCorpus,
    TextRole,
    CorpusTotals,
    count_ngrams,
)
from sensorframe.llm.runtime import Columns, stored, materialize_with_cleanup

BASE_PSEUDOCOUNT = 0.1

# Bucket 0 is for unseen contexts, bucket b for those seen from 2^(b-1) to 2^b - 1 times.
_N_BUCKETS = 64
_BINS_PER_DOUBLING = 16
_SCORE_SCHEMA = "doc_id long, trained_on boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class ScoredCorpus:
    """Per-text ``scores``, the mixture ``weights`` by order and bucket, and the number of training tokens."""

    scores: DataFrame
    weights: np.ndarray
    train_tokens: int


def score_corpus(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    tuning_percent: int = 10,
    exchange: Exchange | None = None,
) -> ScoredCorpus:
    """Fit a model on the rows where ``training`` is true, and score every row with it.

    Texts are ASCII-lowercased, split on whitespace and terminated with an end token; a null or empty text has only the
    end token. Each input row produces one row of ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``score`` (the text's log10 probability) and ``base_score`` (the same under additively smoothed
    unigrams). Rows are not deduplicated, ``doc_id`` may be null, and other columns are ignored. With no training rows,
    every token maps to the single unknown word and both scores are 0. With no tuning texts, the weights are 0.5.
    N-grams are identified by 64-bit hashes. ``exchange`` sizes the counting tasks and does not affect the result.
    """
    # Split by text hash to keep duplicates in the same split; leakage would make long contexts look too reliable.
    role = when(
        pmod(text_hash(), lit(100)) < tuning_percent, int(TextRole.TUNING)
    ).otherwise(int(TextRole.RETAINED))
    texts = select_text_columns(
        docs, role=when(training, role).otherwise(int(TextRole.SCORED_ONLY))
    )
    fit_results = {}

    def fit_and_score() -> DataFrame:
        corpus = count_ngrams(texts, order, exchange or Exchange())
        fit_results.update(
            weights=_fit_mixture_weights(corpus), train_tokens=corpus.training.n_tokens
        )
        return corpus.map_all(
            partial(_score_chunk, weights=fit_results["weights"]), _SCORE_SCHEMA
        )

    scores = materialize_with_cleanup(docs.sparkSession, "scores", fit_and_score)
    return ScoredCorpus(scores, **fit_results)


def fit_em_weights(
    buckets: np.ndarray, ratios: np.ndarray, n_events: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight by expectation-maximisation, given held-out token counts by bucket and ratio.

    A ratio is a token's maximum-likelihood estimate divided by its lower-order probability. Add-one smoothing keeps
    the fitted weights away from 0 and 1, and empty buckets are interpolated from their neighbours.
    """
    weights = np.full(_N_BUCKETS, 0.5)
    totals = np.bincount(buckets, n_events, _N_BUCKETS)
    for _ in range(2000):
        weighted = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets, n_events * weighted / (weighted + 1 - weights[buckets]), _N_BUCKETS
        )
        weights, prev_weights = (expected_counts + 1) / (totals + 2), weights
        if np.abs(weights - prev_weights).max() < 1e-9:
            break
    if len(observed := np.flatnonzero(totals)):
        weights = np.interp(np.arange(_N_BUCKETS), observed, weights[observed])
    weights[0] = 0
    return weights


def _iter_ml_estimates(
    chunk: TokenChunk, counts: list[np.ndarray], totals: CorpusTotals
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield every token's maximum-likelihood estimate and its context's frequency bucket."""
    yield counts[0] / max(totals.n_tokens, 1), np.full(
        len(counts[0]), min(totals.n_tokens, 1), np.int32
    )
    for lower_order_counts, ngram_counts in zip(counts, counts[1:], strict=False):
        # The context is the (n-1)-gram ending at the previous token, or the start of the text for its first token.
        context_counts = np.roll(lower_order_counts, 1)
        context_counts[chunk.starts] = totals.n_texts
        yield ngram_counts / np.maximum(context_counts, 1), np.frexp(context_counts)[1]


def _count_tuning_events(
    chunk: TokenChunk, counts: list[np.ndarray], totals: CorpusTotals
) -> Columns:
    is_tuning = np.repeat(chunk.roles == TextRole.TUNING, chunk.lengths)
    events = {}
    for order, (estimates, buckets) in enumerate(
        _iter_ml_estimates(chunk, counts, totals), 1
    ):
        events |= {
            f"estimate_{order}": estimates[is_tuning].astype(np.float32),
            f"bucket_{order}": buckets[is_tuning],
        }
    return events


def _fit_mixture_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit the weights one order at a time. For each, Spark aggregates all tuning tokens into a bounded histogram."""
    orders = range(1, len(corpus.answers) + 1)
    schema = ", ".join(
        f"estimate_{order} float, bucket_{order} int" for order in orders
    )
    events = stored(corpus.map_tuning(_count_tuning_events, schema), "tuning")

    weights = []
    lower_order_prob = lit(1 / (corpus.training.n_distinct + 1))
    for order in orders:
        estimate = col(f"estimate_{order}")
        bucket = col(f"bucket_{order}")
        ratios = events.filter(bucket > 0).select(
            bucket.alias("bucket"), (estimate / lower_order_prob).alias("ratio")
        )
        bins = ratios.groupBy("bucket", floor(log2("ratio") * _BINS_PER_DOUBLING))
        histogram = bins.agg(
            avg("ratio").alias("ratio"), count("*").alias("n")
        ).toArrow()
        weights.append(
            fit_em_weights(
                *(histogram[name].to_numpy() for name in ("bucket", "ratio", "n"))
            )
        )
        weight = lit(weights[-1].tolist())[bucket]
        lower_order_prob = weight * estimate + (1 - weight) * lower_order_prob
    return np.array(weights)


def _score_chunk(
    chunk: TokenChunk,
    counts: list[np.ndarray],
    totals: CorpusTotals,
    weights: np.ndarray,
) -> Columns:
    probs = 1 / (totals.n_distinct + 1)
    for bucket_weights, (estimates, buckets) in zip(
        weights, _iter_ml_estimates(chunk, counts, totals), strict=True
    ):
        probs = probs + bucket_weights[buckets] * (estimates - probs)
    unigram_probs = (counts[0] + BASE_PSEUDOCOUNT) / (
        totals.n_tokens + BASE_PSEUDOCOUNT * (totals.n_distinct + 1)
    )
    return {
        "doc_id": chunk.doc_ids,
        "trained_on": chunk.roles != TextRole.SCORED_ONLY,
        "n_tokens": chunk.lengths,
        "n_known": np.add.reduceat(counts[0] > 0, chunk.starts, dtype=np.int64),
        "base_score": np.add.reduceat(np.log10(unigram_probs), chunk.starts),
        "score": np.add.reduceat(np.log10(probs), chunk.starts),
    }
