from itertools import product

import numpy as np
import pytest

from sensorframe.llm.arrays import segment_offsets
from sensorframe.llm.language import fit_language_identifier, viterbi_spans
from tests.helpers import create_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

SYLLABLES = {
    "en": "th er in an re on ing ed st ly ou ea",
    "de": "sch ung ei en ch keit ge ü ber zu st er",
    "ru": "ов на ст ый ко про ни ть",
}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    rows += [(None, "en"), ("1 2 3", "digits"), (generate_text(0, 80, "xq zz"), None)]
    return fit_language_identifier(create_df(spark, rows, "text string, lang string"))


def identify(spark, identifier, rows):
    return {
        row[0]: row[1]
        for row in create_documents_df(spark, rows)
        .select("text", identifier.identify(spark))
        .collect()
    }


def test_identifies_language_of_unseen_texts(spark, identifier):
    assert identifier.languages == ("de", "en", "ru")
    expected = {
        generate_text(seed, 8, syllables).title(): lang
        for lang, syllables in SYLLABLES.items()
        for seed in range(50, 80)
    }
    predictions = identify(spark, identifier, list(enumerate(expected)))
    assert {text: result.lang for text, result in predictions.items()} == expected
    assert min(result.score for result in predictions.values()) > 0.9


def test_splits_mixed_texts_at_language_boundaries(spark, identifier):
    english, german, russian = (
        generate_text(99, n, SYLLABLES[lang])
        for lang, n in (("en", 60), ("de", 20), ("ru", 1))
    )
    mixed_text = f"😀 {english}. {german}, {russian}!"
    loanword_text = f"{english} schungkeit {english}"
    predictions = identify(spark, identifier, [(1, mixed_text), (2, loanword_text)])
    spans = [
        (mixed_text[start:end], lang)
        for start, end, lang in predictions[mixed_text].spans
    ]
    assert spans == [(english, "en"), (german, "de"), (russian, "ru")]
    letter_counts = [len(text.replace(" ", "")) for text, _ in spans]
    assert (predictions[mixed_text].lang, predictions[mixed_text].score) == (
        "en",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )
    assert [span.lang for span in predictions[loanword_text].spans] == ["en"]


def test_handles_edge_case_texts(spark, identifier):
    predictions = identify(spark, identifier, [*EDGE_CASE_ROWS, (20, "日本語")])
    for text, result in predictions.items():
        assert (result.lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= result.score <= 1
    assert (
        predictions["日本語"].lang in identifier.languages
        and predictions["日本語"].score == 0
    )


def test_language_is_undetermined_without_training_labels(spark):
    empty_identifier = fit_language_identifier(
        create_df(spark, [("some text", None)], "text string, lang string")
    )
    assert identify(spark, empty_identifier, [(1, "some text")]) == {
        "some text": ("und", 0.0, [])
    }


@pytest.mark.parametrize("penalty", [0.0, 0.7, 2.0, 50.0])
def test_viterbi_matches_brute_force(penalty):
    lengths = np.array([4, 0, 7, 1, 7, 3])
    scores = np.random.default_rng(1).normal(size=(lengths.sum(), 3))
    scores[5, :2] = -np.inf
    span_starts, states = viterbi_spans(scores, lengths, penalty)
    decoded_states = np.repeat(states, np.diff([*span_starts, len(scores)]))
    offsets = segment_offsets(lengths)
    for start, stop in zip(offsets, offsets[1:], strict=False):
        paths = np.array(list(product(range(3), repeat=stop - start)), int)
        path_scores = scores[np.arange(start, stop), paths].sum(
            axis=1
        ) - penalty * np.count_nonzero(np.diff(paths), axis=1)
        assert (
            decoded_states[start:stop].tolist() == paths[path_scores.argmax()].tolist()
        )
