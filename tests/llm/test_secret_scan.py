"""Test secret scanning against a Python regex reference, and incremental ledger updates."""

import hashlib
import random
import re

import pytest

from ledgerlift.llm import SecretLedger, SecretRule, redact_secrets, scan_secrets
from ledgerlift.llm.queries import document_secrets
from ledgerlift.llm.secret_scan import SECRET_RULES
from tests.comparison import physical_plan
from tests.llm.corpus import make_documents, with_clashing_columns

# All credentials in this file are fake test data.
HEX = "0123456789abcdef0123"
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE234567890"
TEXTS = [
    None,
    "",
    "nothing to see",
    f'😀 é password={HEX} and {AWS_ACCESS_KEY}, API_KEY\' : "abc/def+ghi=jkl"',
    "token=secret: abcdefghijklmnop",
    "toKen=abcdefghijklmnop \u017fecret=abcdefghijklmnop",
    f"{HEX[:15]} {AWS_ACCESS_KEY[:17]} passwd=elevenchars",
    f"{HEX} " * 20_000,
    "a" * 300_000,
]


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.I | re.A), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_spans_match_regex_reference(spark, tmp_path, setting, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(3)
    parts = [
        HEX,
        HEX[:9],
        AWS_ACCESS_KEY,
        "AKIA",
        "token",
        "Secret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "zz",
    ]
    texts = (
        TEXTS
        + [TEXTS[3]] * 60
        + ["".join(rng.choices(parts, k=25)) for _ in range(150)]
    )
    docs = with_clashing_columns(make_documents(spark, texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    actual = sorted(document_secrets(spark, str(tmp_path)).collect())
    for row, text in zip(actual, texts, strict=True):
        spans = reference_spans(text)
        expected_spans = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [kind for kind, _, _ in spans]
        assert row.spans == expected_spans
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, tmp_path):
    docs = make_documents(spark, [f"😀 Token = '{HEX}' password=short"])
    ledger_dir = tmp_path / "ledger"
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    [row] = document_secrets(spark, str(tmp_path), str(ledger_dir)).collect()
    assert row.spans == "assign:2:31,hex:11:31"
    [row] = redact_secrets(
        docs, SecretLedger(spark, str(ledger_dir)), filler="#"
    ).collect()
    assert row.text == "😀 Token = '#' password=short"


def test_only_new_blobs_and_new_rule_versions_are_scanned(spark, tmp_path):
    def make_history_df(*rows):
        return spark.createDataFrame(rows, "path string, revision int, text string")

    keys = ("path", "revision")
    ledger_dir = str(tmp_path / "ledger")
    initial_rows = [("a", 1, f"x {HEX}"), ("a", 2, "cleaned"), ("b", 1, f"x {HEX}")]
    updated_df = make_history_df(
        *initial_rows, ("c", 7, f"x {HEX}"), ("a", 3, "pin 1234")
    )
    rules = [SecretRule("hex", "[0-9a-f]{16,}")]
    assert (
        SecretLedger(spark, ledger_dir, rules).update(
            make_history_df(*initial_rows), keys
        )
        == 2
    )
    assert SecretLedger(spark, ledger_dir, rules).update(updated_df, keys) == 1
    assert SecretLedger(spark, ledger_dir, rules).update(updated_df, keys) == 0

    extended_ledger = SecretLedger(
        spark, ledger_dir, [*rules, SecretRule("pin", r"pin (\d+)", group=1)]
    )
    assert extended_ledger.update(updated_df, keys) == 3
    actual = {
        row[:2]: row.secrets
        for row in scan_secrets(updated_df, extended_ledger, keys).collect()
    }
    hex_spans = [("hex", 2, 22)]
    assert actual == {
        ("a", 1): hex_spans,
        ("a", 2): [],
        ("a", 3): [("pin", 4, 8)],
        ("b", 1): hex_spans,
        ("c", 7): hex_spans,
    }

    strict_ledger = SecretLedger(
        spark, ledger_dir, [SecretRule("hex", "[0-9a-f]{32,}")]
    )
    assert not any(
        row.secrets for row in scan_secrets(updated_df, strict_ledger, keys).collect()
    )


def test_detects_private_keys_and_url_passwords(spark):
    key = "-----BEGIN PRIVATE KEY-----\n" + "Zm9v" * 16 + "\n-----END PRIVATE KEY-----"
    docs = make_documents(spark, [key, "db at postgres://me:hunter22@example.org/x"])
    actual = [row.secrets for row in sorted(scan_secrets(docs).collect())]
    assert actual == [[("private_key", 28, 93)], [("url_password", 20, 28)]]
    assert len({rule.version for rule in SECRET_RULES}) == len(SECRET_RULES)


def test_redaction_preserves_rows_and_schema(spark, no_broadcast):
    rows = [
        (1, TEXTS[3]),
        (1, TEXTS[3]),
        (None, HEX),
        (2, None),
        (3, "plain"),
        (4, TEXTS[7]),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    result = redact_secrets(docs, filler="#")
    redacted = '😀 é password=# and #, API_KEY\' : "#"'
    expected = [(1, redacted)] * 2 + [
        (None, "#"),
        (2, None),
        (3, "plain"),
        (4, "# " * 20_000),
    ]
    assert result.dtypes == docs.dtypes
    assert sorted((row[:2] for row in result.collect()), key=str) == sorted(
        expected, key=str
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))


def test_handles_empty_input(spark):
    assert scan_secrets(make_documents(spark, [])).count() == 0
