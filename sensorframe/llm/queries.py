"""Queries that run each corpus operator on a full table in a data folder, replacing large outputs with digests."""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from sensorframe.llm import bpe
from sensorframe.llm.documents import select_text_columns
from sensorframe.llm.exact_dedup import find_exact_duplicates
from sensorframe.llm.language import fit_language_identifier
from sensorframe.llm.language_model import score_corpus
from sensorframe.llm.near_dedup import find_near_duplicates
from sensorframe.llm.packing import pack_items
from sensorframe.llm.pieces import tokenize_into_pieces
from sensorframe.llm.secret_scan import BASE_RULES, DEFAULT_RULES, SecretLedger
from sensorframe.llm.sharding import assign_shards
from sensorframe.llm.top_k import quantize, top_k
from sensorframe.llm.warc_reader import read_index, read_records, resolve_revisits
from sensorframe.llm.warc_writer import write_packages
from sensorframe.sources.scratch import create_scratch_dir

SEQUENCE_TOKENS = 2048


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table from a data folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)


def pack_documents(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each piece's placement and the CRC-32 of its token ids."""
    pieces_df = tokenize_into_pieces(
        docs_df,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        SEQUENCE_TOKENS,
    )
    return pack_items(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        "length",
        SEQUENCE_TOKENS,
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``pack_documents`` on the ``documents`` table."""
    return pack_documents(read_documents(spark, folder), tokenizer_dir)


def byte_pair_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and the SHA-256 digests of its token ids and decoded text."""
    encoded_df = bpe.encode_and_decode(
        read_documents(spark, folder),
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir),
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the minimum id in its connected component (Jaccard >= 0.75 on five-word shingles)."""
    components_df = find_near_duplicates(read_documents(spark, folder))
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return components_df.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, folder)).drop("text_key")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus. Null ids belong to neither split."""
    docs_df = read_documents(spark, folder)
    is_held_out = _fold_id(3) == 1
    identifier = fit_language_identifier(docs_df.filter(~is_held_out))
    return docs_df.select("doc_id", identifier.identify(spark).alias("found")).select(
        "doc_id",
        is_held_out.eqNullSafe(True).alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        _format_spans(col("found.spans"), "lang").alias("spans"),
    )


def secret_findings(
    spark: SparkSession, folder: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule findings.

    Base rule spans cover the whole match, so an assignment's span starts at the secret's name.
    """
    rules = [
        replace(rule, whole_match=True) if rule in BASE_RULES and rule.group else rule
        for rule in DEFAULT_RULES
    ]
    scanned_df = SecretLedger(spark, ledger_dir).scan(
        select_text_columns(read_documents(spark, folder)), rules
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(_format_spans(filter_spans(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def archived_pages(
    spark: SparkSession, folder: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to packaged web archives, read them back, and return each page's record metadata."""
    pages_df = spark.read.parquet(f"{folder}/pages.parquet")
    records_df = read_records(
        read_index(
            write_packages(
                pages_df, archive_dir or create_scratch_dir(spark, "archives")
            )
        )
    )
    metadata_df = records_df.withColumn(
        "payload_bytes", length("payload").cast("long")
    ).drop("payload", "url", "date")
    resolved_df = resolve_revisits(metadata_df, ["payload_bytes", "payload_digest"])
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbors by quantized inner product for each embedding whose id is divisible by 50."""
    embeddings_df = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors_df = embeddings_df.select("vec_id", quantize("embedding").alias("vector"))
    return top_k(vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the corpus.

    Null ids belong to neither split.
    """
    is_held_out = _fold_id(10) == 0
    result = score_corpus(read_documents(spark, folder), training=~is_held_out)
    return result.scores.select(
        "doc_id",
        is_held_out.eqNullSafe(True).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(result.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_shards(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes. Each record has 16 bytes of overhead."""
    sized_df = select_text_columns(read_documents(spark, folder)).select(
        "doc_id",
        (octet_length("text").cast("long") + 16).alias("size"),
        crc32("text").alias("text_crc32"),
    )
    return assign_shards(sized_df, n_shards, "size").select(
        *sized_df.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _format_spans(spans: Column, label_field: str) -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
