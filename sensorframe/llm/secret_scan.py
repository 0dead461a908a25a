"""Incremental secret scanning over every version of a set of files or documents.

Texts are content-addressed by SHA-256. A ledger records which rule versions each blob has been scanned with and the
match offsets; it never stores the secrets themselves. A scan applies each rule version only to blobs not yet scanned
with it, however many paths and revisions share them, then joins the ledger's findings back to every input row.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    expr,
    flatten,
    greatest,
    length,
    lit,
    sha2,
    size,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from sensorframe.llm.arrays import iter_text_chunks
from sensorframe.llm.bloom import build_bloom_filter
from sensorframe.llm.documents import text_or_empty, expand_struct, row_to_struct
from sensorframe.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    eager_shuffle_cleanup,
    stored,
)
from sensorframe.operators.cleaning import add_columns_with_pushdown_barrier
from sensorframe.sources import files
from sensorframe.sources.scratch import create_scratch_dir

_SPAN_FIELDS = "start: long, end: long"
_LEDGER_SCHEMA = f"blob binary, versions array<string>, findings array<struct<version: string, {_SPAN_FIELDS}>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that flags each leftmost non-overlapping match whose ``group`` is at least ``min_length`` long.

    The reported span covers the capture group, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of all the rule's fields, so that editing a rule triggers a rescan."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def find(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end offset of each secret, in code points."""
        return [
            match.span(0 if self.whole_match else self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]


# Credential assignments, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The base rules plus PEM private keys, JSON web tokens and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@\[\]]+)@", 1, 6),
)


class SecretLedger:
    """A ledger of scan results, stored in ``folder`` (which may contain earlier runs) or in a new scratch directory.

    Each row is self-contained, so an interrupted or repeated scan leaves the ledger consistent.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self._folder = folder or create_scratch_dir(spark, "ledger")
        files.make_directory(spark, self._folder)

    def records(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the rule ``versions`` applied and their ``findings``."""
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def scan(
        self, docs_df: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
    ) -> DataFrame:
        """Scan ``docs_df`` for secrets and return every row with ``text`` replaced by ``blob`` and ``spans``.

        ``spans`` lists the ``kind``, ``start`` and ``end`` of each secret, sorted by start and then by rule order.
        Null text is treated as empty. Existing ``blob`` and ``spans`` columns are replaced; all others, such as a path
        or revision, pass through unchanged. Duplicate rows are preserved.
        """
        metadata_df = docs_df.drop("text")
        paths_df = stored(
            docs_df.select(
                _content_hash().alias("blob"), row_to_struct(metadata_df).alias("path")
            ),
            "paths",
        )
        current_versions = lit([rule.version for rule in rules]).cast("array<string>")
        self._scan_unseen(docs_df, self._unseen(paths_df, current_versions), rules)

        def get_rule_index(finding: Column) -> Column:
            return array_position(current_versions, finding["version"]).cast("int")

        current_findings = F.filter(
            "findings", lambda finding: get_rule_index(finding) > 0
        )
        indexed_findings = transform(
            current_findings,
            lambda f: _named_struct(
                start=f["start"], rule=get_rule_index(f), end=f["end"]
            ),
        )
        records_df = (
            self.records()
            .select("blob", indexed_findings.alias("found"))
            .filter("size(found) > 0")
        )
        findings_df = records_df.groupBy("blob").agg(
            array_sort(_union_arrays("found")).alias("found")
        )
        kinds = lit([rule.kind for rule in rules]).cast("array<string>")
        spans = transform(
            coalesce("found", array()),
            lambda f: _named_struct(
                kind=element_at(kinds, f["rule"]), start=f["start"], end=f["end"]
            ),
        )
        joined_df = paths_df.join(stored(findings_df, "findings"), "blob", "left")
        return expand_struct(joined_df, "path", {"blob": col("blob"), "spans": spans})

    def redact_documents(
        self, docs_df: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
    ) -> DataFrame:
        """Replace each secret in ``text`` with a placeholder and recompute ``n_chars``, if present, for those rows.

        Rows without secrets are unchanged and, apart from Bloom filter false positives, are not shuffled.
        """
        scanned_df = self.scan(docs_df.select("doc_id", "text"), rules)
        findings_df = stored(
            scanned_df.filter("size(spans) > 0").select("blob", "spans").distinct(),
            "secrets",
        )
        may_have_secrets = build_bloom_filter(findings_df, "blob")(col("blob"))
        hashed_df = add_columns_with_pushdown_barrier(
            docs_df.select(row_to_struct(docs_df).alias("row"), "text"),
            {"blob": _content_hash()},
        )
        candidates_df = (
            hashed_df.filter(may_have_secrets)
            .drop("text")
            .join(findings_df, "blob", "left")
        )

        redacted_text = redact(col("row.text"), col("spans"))
        redacted_row = col("row").withField("text", redacted_text)
        if "n_chars" in docs_df.columns:
            redacted_row = redacted_row.withField(
                "n_chars",
                length(redacted_text).cast(docs_df.schema["n_chars"].dataType),
            )
        redacted_df = candidates_df.select(
            when(col("spans").isNull(), col("row")).otherwise(redacted_row).alias("row")
        )
        return (
            hashed_df.filter(~may_have_secrets)
            .select("row")
            .union(redacted_df)
            .select("row.*")
        )

    def _unseen(self, paths_df: DataFrame, current_versions: Column) -> DataFrame:
        """Return each ``blob`` with its ``n_paths`` and the current rule ``versions`` not yet applied to it."""
        applied_df = (
            self.records().groupBy("blob").agg(_union_arrays("versions").alias("seen"))
        )
        pending_versions = array_except(
            current_versions, coalesce("seen", array())
        ).alias("versions")
        blobs_df = paths_df.groupBy("blob").agg(count("*").alias("n_paths"))
        return stored(
            blobs_df.join(applied_df, "blob", "left").select(
                "blob", "n_paths", pending_versions
            ),
            "blobs",
        )

    def _scan_unseen(
        self, docs_df: DataFrame, blobs_df: DataFrame, rules: Sequence[SecretRule]
    ) -> None:
        """Scan each pending (blob, rule version) pair once and append the results to the ledger.

        Most blobs have the same pending versions: all on the first scan, one after a rule change, and none otherwise.
        These are scanned map-side. Only duplicated texts, texts with different pending versions and Bloom filter
        false positives are shuffled.
        """
        if blobs_df.filter("size(versions) > 0").isEmpty():
            return
        most_common_versions = (
            blobs_df.groupBy("versions")
            .count()
            .orderBy(desc("count"), "versions")
            .first()
            .versions
        )
        default_versions = lit(most_common_versions).cast("array<string>")
        exceptions_df = blobs_df.filter(
            (col("versions") != default_versions)
            | expr("n_paths > 1 AND size(versions) > 0")
        )
        bloom_filter = build_bloom_filter(exceptions_df, "blob")
        apply_rules = partial(
            _apply_rules, rules={rule.version: rule for rule in rules}
        )

        def apply_rules_map_side(batches: Batches) -> Iterator[Columns]:
            return apply_rules(
                batch.filter(~bloom_filter.admits(batch["probe"])) for batch in batches
            )

        texts_df = add_columns_with_pushdown_barrier(
            docs_df.select(text_or_empty().alias("text")), {"blob": _content_hash()}
        )
        pending_df = (
            texts_df.filter(bloom_filter(col("blob")))
            .dropDuplicates(["blob"])
            .join(exceptions_df, "blob", "left")
        )
        pending_df = pending_df.select(
            "blob", "text", coalesce("versions", default_versions).alias("versions")
        ).filter("size(versions) > 0")
        scanned_df = map_batches(pending_df, apply_rules, _LEDGER_SCHEMA)
        if most_common_versions:
            probed_df = texts_df.withColumns(
                {"versions": default_versions, "probe": bloom_filter.probe(col("blob"))}
            )
            scanned_df = scanned_df.union(
                map_batches(probed_df, apply_rules_map_side, _LEDGER_SCHEMA)
            )
        with eager_shuffle_cleanup(self._spark):
            scanned_df.write.parquet(self._folder, mode="append")


def _content_hash() -> Column:
    """Return the binary SHA-256 digest of the ``text`` column, treating null as empty."""
    return unhex(sha2(text_or_empty(), 256))


def redact(text: Column, spans: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each of the sorted ``spans`` in ``text`` with ``placeholder``, merging overlapping spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        gap_text = substring(
            text, (acc["end"] + 1).cast("int"), (span["start"] - acc["end"]).cast("int")
        )
        parts = when(
            span["start"] >= acc["end"], array_append(acc["parts"], gap_text)
        ).otherwise(acc["parts"])
        return _named_struct(parts=parts, end=greatest(acc["end"], span["end"]))

    def join_parts(acc: Column) -> Column:
        return array_join(
            array_append(acc["parts"], substr(text, (acc["end"] + 1).cast("int"))),
            placeholder,
        )

    initial = _named_struct(
        parts=array().cast("array<string>"), end=lit(0).cast("long")
    )
    return when(
        size(spans) > 0, aggregate(spans, initial, merge_span, join_parts)
    ).otherwise(text)


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _union_arrays(array_col: str) -> Column:
    """Union the arrays in a group. Groups are small: a blob has one ledger row per scan that added a rule version."""
    return array_distinct(flatten(collect_list(array_col)))


def _apply_rules(batches: Batches, rules: dict[str, SecretRule]) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        findings = [
            [
                (version, *span)
                for version in versions
                for span in rules[version].find(text)
            ]
            for text, versions in zip(
                chunk["text"].to_pylist(), chunk["versions"].to_pylist(), strict=True
            )
        ]
        yield {
            "blob": chunk["blob"],
            "versions": chunk["versions"],
            "findings": findings,
        }
