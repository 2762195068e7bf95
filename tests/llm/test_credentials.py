"""Test secret scanning against a Python regex reference implementation. All credentials are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from storepulse.llm import credentials, queries
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import to_multiset

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def key(seed):
    return hashlib.sha1(str(seed).encode()).hexdigest()


def expected_spans(text):
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_base_spans_match_reference_scan(spark, tmp_path):
    rng = random.Random(5)
    fragments = ["token", "Secret", "API_KEY", "ſecret", "=", ":", " ", '"', "\n", "😀"]
    fragments += ["AKIA", "A1B2C3", "abcd", key(1)[:16]]
    rows = [
        (
            n,
            "".join(rng.choices(fragments, k=rng.randrange(200))),
            None,
            f"owner{n % 3}",
        )
        for n in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, key(2)),
        (700, f"token=secret: abcdefghij {key(3)} {key(3)}"),
    ]
    rows += [rows[-1], (700, f"other {key(5)}"), (701, f"{LONG_TEXT} {key(4)}")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.secret_spans(spark, str(tmp_path)).collect()
    expected = []
    for doc_id, text, *_ in rows:
        spans = expected_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(spans).encode()).hexdigest(),
                spans,
            )
        )
    assert to_multiset(
        (*row[:5], re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
        for row in result
    ) == to_multiset(expected)
    assert all(
        sum(row[column] for row in result)
        for column in ("n_assign", "n_access", "n_hex", "n_live")
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    rows = [(n, key("manual"), f"repo{n}", f"owner{n % 4}") for n in range(12)]
    rows += [(100 + n, key("own"), f"repo{n}", "owner0") for n in range(30)]
    rows += [(200 + n, key("fork"), "repo", [None, "owner1"][n % 2]) for n in range(20)]
    rows += [(300, "password = your_password_here"), (301, "0" * 40)]
    rows += [
        (400, "postgres://app:Tr0ub4dor@db.test/x"),
        (401, "see Zx81kQpLm3Vb7Ny2Tc5Rw9HdJ4 there"),
    ]
    findings = credentials.scan(
        documents(spark, rows), owner=col("source"), repository=col("lang")
    ).collect()
    assert {
        (row.doc_id // 100, row.kind, row.n_owners, row.n_repositories, row.verdict)
        for row in findings
    } == {
        (0, "hex", 4, 12, "example"),
        (1, "hex", 1, 30, "live"),
        (2, "hex", 2, 2, "shared"),
        (3, "assign", 1, 1, "placeholder"),
        (3, "hex", 1, 1, "placeholder"),
        (4, "url", 1, 1, "live"),
        (4, "opaque", 1, 1, "live"),
    }
    assert len(findings) == len(rows)


def test_redacts_only_sensitive_credentials(spark):
    redaction_cases = [
        (1, f'😀 token = "{key(1)}" é {key(2)}', '😀 token = "[SECRET]" é [SECRET]'),
        (None, f"{key(3)} {LONG_TEXT}", f"[SECRET] {LONG_TEXT}"),
        (3, " ".join(map(key, range(10, 5000))), " ".join(["[SECRET]"] * 4990)),
        (4, f"secret: x{key(4)}.tail!", "secret: [SECRET]!"),
        (4, f"secret: x{key(4)}.tail!", "secret: [SECRET]!"),
    ]
    unchanged_rows = [
        *EDGE_CASE_ROWS,
        *((10 + n, key("manual"), None, f"owner{n}") for n in range(10)),
    ]
    documents_df = documents(
        spark, [row[:2] for row in redaction_cases] + unchanged_rows
    )
    redacted_df = credentials.redact(
        documents_df, queries.find_credential_candidates(documents_df)
    )
    assert redacted_df.columns == documents_df.columns
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        [row[::2] for row in redaction_cases] + [row[:2] for row in unchanged_rows]
    )


def test_empty_input_returns_no_findings(spark):
    assert not queries.find_credential_candidates(documents(spark, [])).collect()
