import random
import string

import pytest
import tiktoken

from sensorframe.llm import bpe
from sensorframe.llm.queries import resolve_tokenizer_path
from tests.helpers import get_physical_plan, create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)


def make_edge_case_texts() -> list[tuple[int, str]]:
    """Generate texts with overlapping merge pairs, word lengths around the long-word limit, and random characters."""
    rng = random.Random(1)
    texts = [
        unit * n
        for unit in ("a", "ab", "aab", " ", "\n", "=-", "0", "é", "the")
        for n in (3, 7, 64, 129, 1001)
    ]
    texts += [
        "".join(rng.choices(letters, k=n))
        for letters in (string.ascii_letters, "aeht")
        for n in (127, 128, 900)
    ]
    texts += [
        "".join(chr(rng.randrange(1, 0x3000)) for _ in range(80)) for _ in range(40)
    ]
    texts += [
        "".join(rng.choices(letters, k=30_000))
        for letters in (string.ascii_lowercase, string.digits)
    ]
    for units in (["a", "b", "e", "ab"], "-=*._", "01", " \n", "\0!"):
        texts += [
            "".join(rng.choice(units) * rng.choice([1, 2, 3, 9, 41]) for _ in range(30))
            for _ in range(5)
        ]
    return list(enumerate([*texts, generate_text(5, 300).replace(" ", "")], 100))


@pytest.mark.parametrize(
    "vocabulary", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary):
    path = resolve_tokenizer_path(vocabulary)
    rows = EDGE_CASE_ROWS + make_edge_case_texts()
    ranks = bpe.read_ranks(path)
    reference = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        bpe.encode_and_decode(create_documents_df(spark, rows), path),
        "doc_id",
        "ids",
        "decoded",
    ) == sort_rows(expected)


def test_encode_then_decode_does_not_shuffle(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    docs = create_df(spark, [(1, "Hello world")], "doc_id int, text string")
    decoded = bpe.decode(bpe.encode(docs, path), path)
    assert "Exchange" not in get_physical_plan(decoded)
    assert collect_sorted_tuples(decoded, "doc_id", "decoded") == [(1, b"Hello world")]


def test_decode_returns_null_for_invalid_token_ids(spark):
    rows = [
        (1, [15496, 995]),
        (2, []),
        (3, None),
        (4, [15496, None]),
        (5, [15496, 50256]),
        (6, [-1]),
    ]
    decoded = bpe.decode(
        create_df(spark, rows, "doc_id long, ids array<int>"),
        resolve_tokenizer_path("byte_bpe_50k.tiktoken"),
    )
    assert dict(decoded.coalesce(1).collect()) == {
        1: b"Hello world",
        2: b"",
        3: None,
        4: None,
        5: None,
        6: None,
    }
