"""Tests for the table-level jobs and the pipeline on the supplied corpus, edge cases and empty inputs."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql.functions import col, length, when
from tokenizers import Tokenizer

import corpus_pipeline
from sensorframe.llm import bpe, queries, queries_sql
from sensorframe.llm.runtime import stored
from tests.helpers import assert_same_rows, run_concurrently, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.llm.test_packing import assert_contiguous
from tests.llm.test_sharding import assert_balanced

STATEMENTS = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
}
JOBS = [
    corpus_pipeline.run,
    *STATEMENTS,
    queries.packed_sequences,
    queries.byte_pair_digests,
    queries.predicted_languages,
    queries.secret_findings,
    queries.language_model_scores,
    queries.document_shards,
]


@pytest.fixture(scope="module")
def results(spark, real_study, tmp_path_factory):
    input_dirs = {"real": real_study, "empty": tmp_path_factory.mktemp("empty")}
    for name in ("documents.parquet", "pages.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(Path(real_study, name)).empty_table(),
            input_dirs["empty"] / name,
        )
    cases = [(job, dataset) for job in JOBS for dataset in input_dirs]
    with run_concurrently(
        lambda case: case[0](spark, str(input_dirs[case[1]])).toArrow(), cases
    ) as futures:
        yield lambda job, dataset="real": futures[job, dataset].result()


@pytest.fixture(scope="module")
def corpus(real_study):
    return {
        row["doc_id"]: row
        for row in pq.read_table(Path(real_study, "documents.parquet")).to_pylist()
    }


def select_as_tuples(table: pa.Table, *columns: str) -> list[tuple]:
    return list(zip(*table.select(columns).to_pydict().values(), strict=True))


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(results, real_study, job):
    assert_same_rows(results(job), run_sql(STATEMENTS[job], real_study))


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows_with_same_column_types(results, job):
    assert (
        results(job, "empty").num_rows == 0
        and results(job, "empty").schema.types == results(job).schema.types
    )


def test_packed_sequences_preserve_all_tokens_with_little_padding(results, corpus):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, row in corpus.items():
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        ]
    packed = results(queries.packed_sequences)
    assert sorted(select_as_tuples(packed, "doc_id", "start", "ids_crc32")) == sorted(
        expected
    )
    n_sequences = assert_contiguous(
        select_as_tuples(packed, "sequence_id", "offset", "length"), 2048
    )
    assert n_sequences < 1.01 * sum(packed["length"].to_pylist()) / 2048


def test_byte_pair_digests_match_tiktoken(results, corpus):
    ranks = bpe.read_ranks(queries.resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, row in corpus.items():
        ids = reference_encoding.encode_ordinary(row["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        ]
        expected.append((doc_id, len(ids), *digests))
    actual = results(queries.byte_pair_digests)
    assert sorted(select_as_tuples(actual, *actual.column_names)) == sorted(expected)


def test_predicts_language_of_held_out_documents(results, corpus):
    predictions = select_as_tuples(
        results(queries.predicted_languages), "doc_id", "lang_pred", "held_out"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, _, held_out in predictions
    )
    assert (
        np.mean(
            [
                lang == corpus[doc_id]["lang"]
                for doc_id, lang, held_out in predictions
                if held_out
            ]
        )
        > 0.97
    )


def test_secret_finding_counts_and_digests_match_spans(results, corpus):
    rows = results(queries.secret_findings).to_pylist()
    assert (
        len(rows) == len(corpus)
        and 0 < sum(bool(row["spans"]) for row in rows) < len(rows) / 5
    )
    for row in rows:
        base_spans = [
            span
            for span in row["spans"].split(",")
            if span.startswith(("assign", "access", "hex"))
        ]
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(base_spans)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )


def test_language_model_outperforms_baseline_on_held_out_documents(results):
    scores = results(queries.language_model_scores).to_pandas()
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.base_score[scores.held_out].sum()
        < scores.score[scores.held_out].sum()
        < 0
    )


def test_document_shards_are_balanced(results, corpus):
    shards = results(queries.document_shards)
    expected = [
        (i, len(row["text"].encode()) + 16, zlib.crc32(row["text"].encode()))
        for i, row in corpus.items()
    ]
    assert sorted(select_as_tuples(shards, "doc_id", "size", "text_crc32")) == sorted(
        expected
    )
    assert_balanced(select_as_tuples(shards, "shard", "slot", "size"), 40)


def test_each_pipeline_stage_handles_edge_case_rows(spark):
    # The password is a dummy test value.
    text_with_secret = f"{generate_text(20, 40)} password=made.up.value"
    original_text = generate_text(21, 200)
    rows = [
        *EDGE_CASE_ROWS,
        (20, text_with_secret),
        (21, original_text),
        (22, replace_random_words(original_text, 1, 1)),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"lang": when(col("doc_id") > 5, "en"), "n_chars": length("text")}
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, ""), "stage")
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(collect_sorted_tuples(docs_df, "doc_id", "text"))

    expected = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    assert stage_outputs[0] == sort_rows(expected)
    expected = [row for row in expected if row[1] != generate_text(1, 60)]
    assert stage_outputs[1] == sort_rows(expected)
    expected = [row for row in expected if row[0] not in (5, 22)]
    assert stage_outputs[2] == sort_rows(expected)
    assert stage_outputs[3] == sort_rows(
        (doc_id, text.replace("made.up.value", "[SECRET]")) for doc_id, text in expected
    )
    assert docs_df.where("n_chars <> length(text)").isEmpty()
    first_pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").where(
        "piece = 0"
    )
    assert collect_sorted_tuples(first_pieces_df, "doc_id") == sort_rows(
        row[:1] for row in expected
    )
