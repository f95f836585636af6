"""All credentials in these tests are fake."""

import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm import queries
from pulselake.llm.guess_cost import SEGMENT_BITS, GuessModel, brute_force_bits
from pulselake.llm.secret_scan import scan_secrets
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    read_rows,
)

MODEL = GuessModel()

EXPECTED_FINDINGS = {
    "𝒳 API_KEY: 'abcdef0123456789'": [
        ("assign", "abcdef0123456789"),
        ("hex", "abcdef0123456789"),
    ],
    "AKIAMADEUP00000000 AKIAMADEUP0000000 0123456789abcde": [
        ("access", "AKIAMADEUP00000000")
    ],
    "password=changemechangeme": [("assign", "changemechangeme")],
    "pwd: k9#Lq2!x, and more": [("guess", "k9#Lq2!x")],
    "The password is Zr7$wq1P.": [("guess", "Zr7$wq1P")],
    "db://app:n8Vq!2xzK@db.example.org --password 'g Tq 81 vx'": [
        ("guess", "n8Vq!2xzK"),
        ("guess", "g Tq 81 vx"),
    ],
    "secret=abcXdefYghiZ!9q": [
        ("assign", "abcXdefYghiZ"),
        ("guess", "abcXdefYghiZ!9q"),
    ],
    'password = "P@ssw0rd!" pwd="qwerty123" pwd: "xxxxxxxxxxxx" pwd="summer1999"': [],
    "The password is required. token = ${DEPLOY_TOKEN} pwd = read_it(path) pwd=[REDACTED]": [],
}


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("Dr4gon1987-03-14", ["word", "date"]),
        ("zxcvbnm,k7k7k7k7k7", ["walk", "repeat"]),
        ("q8Zm!Tpassword", ["brute_force", "word"]),
        ("", []),
    ],
)
def test_values_are_segmented_by_pattern(value, kinds):
    assert [segment.kind for segment in MODEL.segments(value)] == kinds


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("pass word 1999 0312 asd aa X 7 ! é".split()), max_size=6
    ).map("".join)
)
def test_segmentation_minimizes_guess_cost(value):
    patterns = list(MODEL.patterns(value))

    @cache
    def compute_min_bits(start: int) -> float:
        candidates = [
            (end, (end - start) * brute_force_bits(value))
            for end in range(start + 1, len(value) + 1)
        ]
        candidates += [
            (pattern.end, pattern.bits)
            for pattern in patterns
            if pattern.start == start
        ]
        return min(
            (bits + SEGMENT_BITS + compute_min_bits(end) for end, bits in candidates),
            default=0,
        )

    assert MODEL.bits(value) == pytest.approx(compute_min_bits(0))


def test_detects_secrets_and_ignores_placeholders(spark):
    expected = EXPECTED_FINDINGS | {
        "token=" + "aB3/" * 5000: [("assign", "aB3/" * 5000)]
    }
    rows = [*enumerate(expected), *make_edge_case_rows()]
    actual = collect_and_check_passthrough(
        scan_secrets(documents(spark, rows, "secrets", "redacted"))
    )
    assert len(actual) == len(rows)
    for row in actual:
        text = row["text"]
        assert [
            (finding["kind"], text[finding["start"] : finding["end"]])
            for finding in row["secrets"]
        ] == expected.get(text, [])
        assert (row["redacted"] != text) == bool(row["secrets"])
    assert {"𝒳 API_KEY: '[REDACTED]'", "secret=[REDACTED]"} <= {
        row["redacted"] for row in actual
    }


def test_query_reports_all_fixed_pattern_matches(spark, small_data):
    patterns = [
        (
            "assign",
            r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        ("access", r"(AKIA[A-Z0-9]+)", 18),
        ("hex", r"([0-9a-f]+)", 16),
    ]
    texts = dict(read_rows(small_data, "documents", "doc_id", "text"))
    for row in queries.secret_findings(spark, small_data).collect():
        text = texts.pop(row.doc_id)
        spans = [
            (kind, *match.span(1))
            for kind, pattern, min_length in patterns
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        )
        assert (row.n_assign + row.n_access + row.n_hex, row.base_sha256) == (
            len(spans),
            sha256(serialized_spans),
        )
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("guess")
            )
            == serialized_spans
        )
    assert not texts
