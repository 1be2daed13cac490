"""Tests that license scans find every phrase and the same blocks as a brute-force comparison."""

import random
from itertools import pairwise

import pytest

from playledger.llm.license_scan import match_templates, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, text
from tests.support.results import rows


@pytest.mark.parametrize("percent", [50, 75])
def test_template_matches_agree_with_brute_force(spark, percent):
    rng = random.Random(percent)

    def generate_block(max_words: int) -> str:
        return " ".join(
            rng.choices("abcdef", [8, 5, 3, 2, 1, 1], k=rng.randint(1, max_words))
        )

    templates = [("label", generate_block(12)) for _ in range(25)]
    documents = [[generate_block(40) for _ in range(4)] for _ in range(60)]
    expected = [
        (doc_id, block_index, template_index, len(overlap) / len(template_bigrams))
        for doc_id, blocks in enumerate(documents)
        for block_index, block in enumerate(blocks)
        for template_index, (_, template) in enumerate(templates)
        if (template_bigrams := set(pairwise(template.split())))
        and 100 * len(overlap := template_bigrams & set(pairwise(block.split())))
        >= percent * len(template_bigrams)
    ]
    corpus = make_corpus(spark, enumerate(map("\n\n".join, documents)))
    actual = match_templates(corpus, templates, percent)
    assert rows(actual, "doc_id", "block", "template", "containment") == expected
    assert any(row[-1] == percent / 100 for row in expected)


def test_labels_documents_from_phrase_and_template_matches(spark):
    wrapped_bsd_notice = (
        "Redistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions are fulfilled"
    )
    texts = [
        "Under the\nMIT License; CC-BY-NC, cc by nc.",
        "thunder the mit license, under the mİt license, cc by ncé",
        wrapped_bsd_notice,
        "All rights.\nReserved seats.\r\nLicensed under CC BY-SA 4.0",
        text(1, 100_000) + " Apache License, Version 2.0",
    ]
    scanned = scan_licenses(make_corpus(spark, enumerate(texts)))
    assert rows(scanned, "doc_id", "n_words", "phrases.start", "labels", "score") == [
        (0, 10, [0, 4, 7], ["cc-by-nc", "mit"], 1.0),
        (1, 11, [], [], 0.0),
        (2, 21, [], ["bsd"], 0.95),
        (3, 11, [], ["cc-by-sa"], 1.0),
        (4, 100_005, [100_000], ["apache-2"], 1.0),
    ]
    assert "Python" not in scanned._jdf.queryExecution().executedPlan().toString()


def test_preserves_edge_case_and_duplicate_rows(spark):
    notice_rows = [(doc_id, "All rights reserved") for doc_id in (None, -1, -1)]
    actual = rows(
        scan_licenses(make_corpus(spark, [*notice_rows, *enumerate(EDGE_CASE_TEXTS)])),
        "doc_id",
        "labels",
    )
    assert [labels for _, labels in actual] == [["all-rights-reserved"]] * 3 + [
        []
    ] * len(EDGE_CASE_TEXTS)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_corpus(spark, [])).collect() == []
