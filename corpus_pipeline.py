"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last preserves the input columns, regardless of their names. Inputs may contain nulls in any column and duplicate
rows. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorframe.llm.documents import apply_dedup_decisions, row_to_struct
from sensorframe.llm.exact_dedup import find_exact_duplicates
from sensorframe.llm.language import fit_language_identifier
from sensorframe.llm.near_dedup import find_near_duplicates
from sensorframe.llm.queries import pack_documents, read_documents
from sensorframe.llm.runtime import materialize_with_cleanup
from sensorframe.llm.secret_scan import SecretLedger

# Low enough to keep a document that is split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no dominant language among the corpus's ``lang`` values.

    If no row has a ``lang`` label, language identification is skipped and every text containing a letter is kept.
    """
    identifier = fit_language_identifier(docs)
    if not identifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored = docs.select(
        row_to_struct(docs).alias("row"),
        identifier.identify(spark)["score"].alias("score"),
    )
    return scored.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    return apply_dedup_decisions(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near-duplicate texts."""
    return apply_dedup_decisions(docs, find_near_duplicates(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Rows without secrets are unchanged."""
    return SecretLedger(spark).redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning each chunk with its sequence and offset."""
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
