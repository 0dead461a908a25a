import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, size

from sensorframe.llm.queries import secret_findings
from sensorframe.llm.secret_scan import BASE_RULES, SecretRule, SecretLedger, redact
from tests.helpers import create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    collect_sorted_tuples,
)

# All credentials in this file are dummy test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP000000"
PRIVATE_KEY_BLOCK = (
    "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----"
)
SECRETS = {
    "😀 PassWord = 'made.up.value' end": [("assign", "made.up.value")],
    "token=short apikey:12345678": [("assign", "12345678")],
    "secret=token=abcdefgh": [("assign", "token=abcdefgh")],
    "secret=token :abcdefgh": [],
    "\N{LATIN SMALL LETTER LONG S}ecret=abcdefghij to\N{KELVIN SIGN}en=abcdefghij": [],
    f"api_key={HEX}": [("assign", HEX), ("hex", HEX)],
    f"{HEX[1:]} {ACCESS[:-1]} {HEX.upper()}": [],
    f"{ACCESS}X,{HEX}0": [("access", f"{ACCESS}X"), ("hex", f"{HEX}0")],
    f"see {PRIVATE_KEY_BLOCK} at ftp://user:madeup@example.com": [
        ("private_key", PRIVATE_KEY_BLOCK),
        ("url_password", "madeup"),
    ],
}


def test_rules_detect_secrets_without_false_positives(spark):
    texts = dict(enumerate(SECRETS, 100))
    scanned_df = SecretLedger(spark).scan(
        create_documents_df(spark, EDGE_CASE_ROWS + list(texts.items()))
    )
    actual = [
        (doc_id, [(kind, texts[doc_id][start:end]) for kind, start, end in spans])
        for doc_id, spans in collect_sorted_tuples(scanned_df, "doc_id", "spans")
    ]
    assert sort_rows(actual) == sort_rows(
        [(row[0], []) for row in EDGE_CASE_ROWS]
        + list(enumerate(SECRETS.values(), 100))
    )
    assert scanned_df.first()["a.b"] == "extra"


def test_reported_assignment_span_covers_name_and_value(spark, tmp_path):
    expected = {
        "😀 PassWord = 'made.up.value' end": "assign:2:27",
        "password = short": "",
        f"api_key={HEX}": "assign:0:40,hex:8:40",
        f"token:{ACCESS}": "assign:0:22,access:6:22",
    }
    docs_df = create_df(spark, list(enumerate(expected)), "doc_id long, text string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in rows] == list(expected.values())
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(row.spans.encode()).hexdigest() for row in rows
    ]


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def scan(rows, rules):
        ledger = SecretLedger(spark, str(tmp_path))
        scanned_df = ledger.scan(
            create_df(spark, rows, "path string, revision int, text string"), rules
        )
        n_pairs = ledger.records().agg(F.sum(size("versions"))).first()[0]
        return (
            collect_sorted_tuples(scanned_df, "path", "revision", "spans.kind"),
            n_pairs,
        )

    history = [("a", 1, "clean"), ("a", 2, ACCESS), ("a", 3, "clean"), ("b", 1, ACCESS)]
    findings = [("a", 1, []), ("a", 2, ["access"]), ("a", 3, []), ("b", 1, ["access"])]
    assert scan(history, BASE_RULES) == scan(history, BASE_RULES) == (findings, 2 * 3)

    history += [("c", 1, ACCESS), ("c", 2, HEX)]
    assert scan(history, BASE_RULES) == (
        [*findings, ("c", 1, ["access"]), ("c", 2, ["hex"])],
        3 * 3,
    )

    stricter_rules = [
        BASE_RULES[0],
        SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
        BASE_RULES[2],
    ]
    assert scan(history, stricter_rules) == (
        [(*row[:2], ["hex"] if row[2] == HEX else []) for row in history],
        3 * 3 + 3,
    )


@pytest.mark.parametrize("n_known", [20, 380])
def test_incremental_scan_applies_each_rule_once_per_distinct_text(
    spark, tmp_path, n_known
):
    rows = [(i, f"{i % 400} {ACCESS if i % 2 else HEX}") for i in range(450)]
    ledger = SecretLedger(spark, str(tmp_path))
    ledger.scan(create_documents_df(spark, rows[:n_known]), BASE_RULES[:2])
    scanned_df = ledger.scan(create_documents_df(spark, rows), BASE_RULES)
    assert collect_sorted_tuples(scanned_df, "doc_id", "spans.kind") == sort_rows(
        [(i, ["access" if i % 2 else "hex"]) for i, _ in rows]
    )
    pairs_df = ledger.records().select("blob", explode("versions"))
    assert pairs_df.count() == pairs_df.distinct().count() == 400 * 3


def test_redacts_overlapping_and_adjacent_spans(spark):
    rows = [
        ("😀bcdefgh", [(1, 3), (2, 5), (3, 4), (5, 6)], "😀##gh"),
        ("abc", [(0, 3), (0, 3)], "#"),
        ("abc", [], "abc"),
        (None, None, None),
    ]
    df = create_df(
        spark,
        rows,
        "text string, spans array<struct<start: long, end: long>>, expected string",
    )
    for redacted, expected in df.select(
        redact(col("text"), col("spans"), "#"), "expected"
    ).collect():
        assert redacted == expected
