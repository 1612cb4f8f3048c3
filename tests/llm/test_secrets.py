"""Tests for secret scanning. All credentials in this file are fake."""

import re
from hashlib import sha256
from opsflow.llm.secrets import scan_secrets
from tests.llm import corpus
from tests.support import table_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def brute_force(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()


def test_owner_count_distinguishes_examples_from_live_keys(spark):
    example_secret = "token=Zq8rT2mW9xLp4K"
    leaked_secret = "token=Hn5vB7cY1sDf6J"
    shared_secret = "token=Qw3eR8tY2uIo9P"
    common_token = "kJ8s7Hq2Lm9Xz4Vb6Nc1Rt5Yw3"
    rare_token = "pQ4r8Ws2Ed6Rf1Tg9Yh3Uj7Ik5"
    rows = [
        *(
            (n, f"{example_secret} {common_token}", None, f"owner {n}")
            for n in range(5)
        ),
        *((n, leaked_secret, None, "owner 1") for n in range(10, 16)),
        (20, shared_secret, None, "owner 1"),
        *[(21, shared_secret, None, None)] * 2,
        (30, f"password: changeme_please {rare_token} ghp_{'aB3dE5fG7h' * 3}"),
        *corpus.edge_case_rows(),
    ]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, rows))
    scanned_rows = scan_secrets(docs, repository="doc_id", owner="source").collect()
    corpus.assert_conflicting_columns_preserved(scanned_rows)
    findings = {
        row.doc_id: [
            (s.kind, s.n_repositories, s.n_owners, s.verdict) for s in row.secrets
        ]
        for row in scanned_rows
    }
    assert (
        len(scanned_rows) == len(rows)
        and findings[9000] == findings[9001] == findings[None] == []
    )
    assert findings[0] == [("assign", 5, 5, "example")]
    assert findings[10] == [("assign", 6, 1, "live")]
    assert findings[21] == [("assign", 2, 2, "shared")]
    assert [(kind, verdict) for kind, _, _, verdict in findings[30]] == [
        ("assign", "placeholder"),
        ("opaque", "live"),
        ("prefixed", "live"),
        ("opaque", "live"),
    ]
