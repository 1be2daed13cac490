"""Tests for secret scanning against a pure-Python regex and entropy reference implementation."""

import math
import random
import re
from collections import Counter

from playledger.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    find_secrets,
    scan_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus
from tests.support.results import rows

SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
SECRET_PATTERNS = [
    ("assign", rf"""(?ai)(?:{SECRET_KEYWORDS})["']? *[:=] *["']?([\w+/.=-]+)""", 12),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]
# All credentials in this file are fake and used only for testing.
TEXT_FRAGMENTS = [
    *(
        " ",
        "\n",
        "🎧",
        "é",
        "=",
        ": ",
        "'",
        '"',
        "-",
        "Token",
        "PASSWORD",
        "api_key",
        "toKen",
    ),
    *("secret", "AKIA", "Q7XK2M4ZP9", "9f3a7c1e", "0b5d2846"),
    *("Zq8/x+Lw3Vn", "abcdefghij", "Rk5Tp0"),
]


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    for char_class in CHARACTER_CLASSES:
        for run in re.finditer(f"[{re.escape(char_class.alphabet)}]+", text):
            windows = (
                run[0][i : i + char_class.window]
                for i in range(len(run[0]) - char_class.window + 1)
            )
            allowlisted = any(re.search(pattern, run[0]) for pattern in ALLOW_LIST)
            if not allowlisted and any(
                round(entropy(window), 9) >= char_class.bits for window in windows
            ):
                spans.append((char_class.kind, *run.span()))
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=120)) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "JBSWY3DPEHPK3PXP7QZM2VNC4R",
        "é 9f3a7c1e0b5d2846 " * 20_000,
    ]
    texts.append("Zq8/x+Lw3VnRk5Tp0Hy7Gm2J" * 3000)
    scanned = scan_secrets(make_corpus(spark, enumerate(texts)))
    actual = {
        row.doc_id: [(span.kind, span.start, span.end) for span in row.spans]
        for row in scanned.collect()
    }
    assert actual == {
        doc_id: reference_spans(text or "") for doc_id, text in enumerate(texts)
    }
    assert len({span[0] for spans in actual.values() for span in spans}) == 6
    assert "Python" not in scanned._jdf.queryExecution().executedPlan().toString()


def test_detects_high_entropy_substring_and_skips_allowlisted_values(spark):
    texts = [
        "z" * 200 + "Zq8/x+Lw3VnRk5Tp0Hy7Gm2J" + "z" * 200,
        "EXAMPLEZq8/x+Lw3VnRk5Tp0Hy7Gm2J",
        "123e4567-e89b-12d3-a456-426614174f0c quickBrownFoxJumpsOverTheLazyDog",
        "🎧 token = 'example-value-kept'",
        "token=secret: not-assigned-to-anything",
    ]
    actual = find_secrets(make_corpus(spark, enumerate(texts)))
    expected = [(0, "entropy_base64", 0, 424), (3, "assign", 2, 29)]
    assert rows(actual, "doc_id", "kind", "start", "end") == expected


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark):
    texts = [
        "🎧 ApiKey: 'twelve-signs'",
        "password = 'elevensigns'",
        "token=9f3a7c1e0b5d2846",
    ]
    actual = find_secrets(make_corpus(spark, enumerate(texts)))
    expected = [(0, "assign", 2, 23), (2, "assign", 0, 22), (2, "hex", 6, 22)]
    assert rows(actual, "doc_id", "kind", "start", "end") == expected


def test_scans_duplicate_and_null_id_rows_independently(spark):
    secret = "9f3a7c1e0b5d2846"
    documents = make_corpus(
        spark, [(1, f" {secret}"), (1, f" {secret}"), (1, secret), (None, secret)]
    )
    starts = rows(scan_secrets(documents), "doc_id", "spans.start")
    assert starts == [(None, [0]), (1, [0]), (1, [1]), (1, [1])]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_corpus(spark, [])).collect() == []
