import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sensorframe.llm.arrays import unique_hashes
from sensorframe.llm.key_totals import Exchange
from sensorframe.llm.language_model import fit_em_weights, score_corpus
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_sorted_tuples,
    split_words,
)


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [None, None, *split_words(text), " end "]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


class ReferenceLanguageModel:
    """Dictionary-based reference implementation of the interpolated trigram model."""

    def __init__(self, texts: list[str], weights: np.ndarray):
        ngrams = [
            trigram[start:]
            for text in texts
            for trigram in extract_trigrams(text)
            for start in range(3)
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.weights = weights
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def probability(self, trigram: tuple) -> float:
        interpolated = 1 / (len(self.vocabulary) + 1)
        for weights, ngram in zip(
            self.weights, (trigram[2:], trigram[1:], trigram), strict=True
        ):
            if context_count := self.contexts[ngram[:-1]]:
                weight = weights[context_count.bit_length() if len(ngram) > 1 else 1]
                interpolated = (
                    weight * self.counts[ngram] / context_count
                    + (1 - weight) * interpolated
                )
        return interpolated

    def figures(self, text: str | None) -> tuple:
        counts = [self.counts[trigram[2:]] for trigram in extract_trigrams(text)]
        base_score = sum(
            math.log10(
                (n + 0.1) / (self.contexts[()] + 0.1 * (len(self.vocabulary) + 1))
            )
            for n in counts
        )
        return (
            len(counts),
            sum(n > 0 for n in counts),
            base_score,
            sum(
                math.log10(self.probability(trigram))
                for trigram in extract_trigrams(text)
            ),
        )


def generate_markov_text(seed: int) -> str:
    """Generate text in which words depend on the preceding words."""
    rng = random.Random(seed)
    return " ".join(
        (
            generate_text(rng.randrange(40), 4)
            if rng.random() < 0.9
            else generate_text(seed, 1)
        )
        for _ in range(25)
    )


ROWS = EDGE_CASE_ROWS + [(seed, generate_markov_text(seed)) for seed in range(100, 400)]


@pytest.fixture(scope="module")
def scored(spark):
    return score_corpus(
        create_documents_df(spark, ROWS), training=col("doc_id") % 4 != 0
    )


def test_scores_match_normalized_reference_model(scored):
    model = ReferenceLanguageModel(
        [text for doc_id, text in ROWS if doc_id is not None and doc_id % 4],
        scored.weights,
    )
    assert scored.train_tokens == model.contexts[()]
    actual = collect_sorted_tuples(
        scored.scores, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    expected = sorted(
        ((doc_id, *model.figures(text)) for doc_id, text in ROWS), key=repr
    )
    assert actual == [pytest.approx(row) for row in expected]
    for *context, _ in [
        *extract_trigrams(generate_markov_text(101))[:4],
        ("never", "seen", None),
    ]:
        assert sum(
            model.probability((*context, word))
            for word in [*model.vocabulary, "new word"]
        ) == pytest.approx(1)


def test_multi_step_merge_gives_same_scores(spark, scored):
    multi_step = score_corpus(
        create_documents_df(spark, ROWS, 5),
        col("doc_id") % 4 != 0,
        exchange=Exchange(2000, step_bits=2),
    )
    assert_same_rows(multi_step.scores, scored.scores)


@pytest.mark.parametrize("spread", [1, 2**10, 2**64 - 1])
def test_unique_hashes_matches_numpy(spread):
    hashes = np.random.default_rng(1).integers(0, spread, 3000, np.uint64)
    hashes = np.concatenate([hashes ^ np.uint64(1), hashes, hashes[::3]])
    for actual, expected in zip(
        unique_hashes(hashes), np.unique(hashes, return_inverse=True), strict=True
    ):
        assert np.array_equal(actual, expected)


def test_model_outperforms_unigram_baseline_on_held_out_texts(scored):
    held_out_df = scored.scores.filter("NOT trained_on AND doc_id BETWEEN 100 AND 400")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score * 0.5 < score < 0
    assert len(set(scored.weights[2].round(3))) > 3


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scores_df = score_corpus(
        create_documents_df(spark, [(1, "a b")]), training=lit(False), order=2
    ).scores
    assert collect_sorted_tuples(
        scores_df, "n_tokens", "n_known", "base_score", "score"
    ) == [(3, 0, 0.0, 0.0)]


def test_em_converges_to_maximum_likelihood_weights():
    buckets = np.array([2, 2, 2, 4, 4])
    ratios = np.array([0.0, 0.5, 9.0, 0.0, 100.0])
    n_events = np.array([5e5, 2e5, 3e5, 1e5, 9e5])
    weights = fit_em_weights(buckets, ratios, n_events)
    grid = np.linspace(0.001, 0.999, 999)[:, None]
    for bucket in (2, 4):
        log_likelihood = np.log(grid * ratios + 1 - grid) @ (
            n_events * (buckets == bucket)
        )
        assert weights[bucket] == pytest.approx(
            grid[log_likelihood.argmax(), 0], abs=1e-3
        )
    assert weights[0] == 0 and weights[3] == pytest.approx(
        (weights[2] + weights[4]) / 2
    )
