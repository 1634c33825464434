import hashlib
import random
import re

import pytest

from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    make_edge_case_texts,
    stored,
    write_documents,
)
from tillroll.llm import queries
from tillroll.llm.secret_scan import find_secrets

# All credentials in this file are fake test values.
FAKE_GITHUB_TOKEN = "ghp_" + "aB3dE6gH9" * 4
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def assert_base_spans(result: dict, rows: list[dict]) -> None:
    assert len(result) == len(rows)
    for row in rows:
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
                PATTERNS.items()
            )
            for match in re.finditer(pattern, row["text"] or "")
            if len(match[group]) >= min_length
        )
        actual, expected_spans = result[row["doc_id"]], [span for _, _, span in spans]
        assert actual[1:4] == tuple(
            sum(pattern_index == i for _, pattern_index, _ in spans) for i in range(3)
        )
        assert (
            actual.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in actual.spans.split(",") if span.startswith(tuple(PATTERNS))
        ] == expected_spans


def test_spans_match_regex_reference_in_code_points(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "token",
        "SeCrEt",
        "api_key",
        "to\N{KELVIN SIGN}en",
        "AKIA",
        "0123456",
        "ab" * 4,
        *":= '\"\n😀é",
    ]
    texts = make_edge_case_texts() + [
        "".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    texts += [f"token = '{'0a' * 8}' secret=AKIA{'B' * 14}"]
    texts += [
        "token: secret: abcdefghijklmnop",
        "AKIA" + "1" * 13,
        "AKIA" + "1" * 16,
        "0123456789abcdef 😀" * 5000,
    ]
    source_dir = write_documents(tmp_path, list(enumerate(texts)))
    assert_base_spans(
        collect_by_doc_id(queries.secret_scan(spark, source_dir)), stored(source_dir)
    )


def test_query_matches_regex_reference(spark, small_dir):
    assert_base_spans(
        collect_by_doc_id(queries.secret_scan(spark, small_dir)), stored(small_dir)
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    source_dir = write_documents(
        tmp_path, [(1, f"😀 Token = '{'0a' * 8}' passwd=short")]
    )
    (row,) = queries.secret_scan(spark, source_dir).collect()
    assert row.spans == "assign:2:27,hex:11:27"
    assert row.base_sha256 == hashlib.sha256(b"assign:2:27,hex:11:27").hexdigest()


def test_example_verdict_depends_on_distinct_owners_not_occurrences(spark):
    rows = [(i, "password=Zq81mXv03LpT", None, f"owner{i % 4}") for i in range(8)]
    rows += [(i, "password=Kd72nWc95RyB", None, None) for i in range(10, 60)] * 2
    rows += [
        (70, "token: your_token_here", None, "a"),
        (71, "1234567890123456", None, "a"),
    ]
    findings = collect_by_doc_id(find_secrets(create_documents_df(spark, rows)))
    verdicts = [
        (
            findings[doc_id].n_repositories,
            findings[doc_id].n_owners,
            findings[doc_id].verdict,
        )
        for doc_id in (0, 10, 70)
    ]
    assert verdicts == [(8, 4, "example"), (50, 1, "live"), (1, 1, "placeholder")]
    assert findings[71].verdict == "placeholder" and (
        findings[10].start,
        findings[10].end,
    ) == (9, 21)


def test_provider_token_span_is_reported_only_when_classified_live(spark, tmp_path):
    example_token = FAKE_GITHUB_TOKEN.replace("aB3", "zY7")
    rows = [
        (1, f"é {FAKE_GITHUB_TOKEN}", None, "a"),
        *((i, example_token, None, f"owner{i}") for i in (2, 3, 4)),
    ]
    result = collect_by_doc_id(
        queries.secret_scan(spark, write_documents(tmp_path, rows))
    )
    assert (result[1].spans, result[1].n_live) == ("github:2:42", 1)
    assert (result[2].spans, result[2].n_examples) == ("", 1)


@pytest.mark.parametrize(
    ("kind", "before", "value", "after"),
    [
        ("slack", "", "xoxb-" + "1aB2cD3eF4", ""),
        ("stripe", "", "sk_live_" + "1aB2cD3eF4gH5iJ6", ""),
        ("google", "", "AIza" + "1aB2cD3" * 5, ""),
        (
            "jwt",
            "Bearer ",
            ".".join(["eyJ1aB2cD3eF", "eyJ4gH5iJ6kL", "7mN8oP9qR0sT1uV2"]),
            "",
        ),
        ("url_password", "postgres://app:", "1aB2cD3eF4", "@db.invalid/shop"),
        (
            "private_key",
            "-----BEGIN EC " + "PRIVATE KEY-----",
            "\n1aB2cD3eF4gH5iJ6" * 4,
            "-----END",
        ),
    ],
)
def test_detects_known_secret_formats_with_value_spans(
    spark, kind, before, value, after
):
    (finding,) = find_secrets(
        create_documents_df(spark, [(1, before + value + after)])
    ).collect()
    assert (finding.kind, finding.start, finding.end, finding.verdict) == (
        kind,
        len(before),
        len(before + value),
        "live",
    )
