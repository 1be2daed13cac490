"""Tests that boilerplate lines are removed only from the sites where they are frequent."""

from pyspark.sql.functions import col, expr

from playledger.llm.boilerplate import drop_boilerplate, extract_host
from tests.llm.support import CONFLICTING_COLUMNS, make_corpus
from tests.support.results import rows

# The tens digit of doc_id identifies the site; IDs of 90 and above have a null site.
SITE = "if(doc_id < 90, doc_id div 10, NULL)"
PAGES = {
    10: ("menu\nfirst\n\nhalf", "first\n\nhalf"),
    11: ("second\r\n menu\t\r\n\nhalf\nmenu", "second\r\n\nhalf"),
    12: ("menu", ""),
    13: (None, None),
    20: ("menu\nown\nown\nown", "menu\nown\nown\nown"),
    21: ("Menu", "Menu"),
    22: ("", ""),
    30: ("the only page of its site", "the only page of its site"),
    90: ("menu", "menu"),
    91: ("menu", "menu"),
}


def test_drops_only_lines_above_site_frequency_threshold(spark):
    pages = make_corpus(
        spark, [(doc_id, original) for doc_id, (original, _) in PAGES.items()]
    )
    cleaned = drop_boilerplate(pages, expr(SITE), ratio=0.5, min_pages=2)
    actual = rows(
        cleaned, "doc_id", "text", "n_lines", "n_dropped", *CONFLICTING_COLUMNS
    )
    assert [row[:2] for row in actual] == [
        (doc_id, expected) for doc_id, (_, expected) in PAGES.items()
    ]
    assert [row[2:4] for row in actual[:5]] == [(4, 1), (5, 2), (1, 1), (0, 0), (4, 0)]
    assert {value for row in actual for value in row[4:]} == {"extra"}
    assert "Python" not in cleaned._jdf.queryExecution().executedPlan().toString()


def test_cleans_long_duplicate_pages_on_skewed_site_without_broadcast(strained_spark):
    footer = "".join(f"\nline {i}" for i in range(20_000))
    pages = [(1, f"a{footer}"), (1, f"a{footer}"), (None, f"b{footer}"), (2, "c")]
    cleaned = drop_boilerplate(make_corpus(strained_spark, pages), col("host"), 0.5, 2)
    assert rows(cleaned, "doc_id", "text") == [
        (None, "b"),
        (1, "a"),
        (1, "a"),
        (2, "c"),
    ]


def test_preserves_content_when_duplicate_pages_count_once(spark):
    duplicates = [(doc_id, "story\nmenu") for doc_id in range(10)]
    pages = make_corpus(
        spark, [*duplicates, (10, "a\nmenu"), (11, "b\nmenu"), (12, None), (13, None)]
    )
    counted_per_row, counted_once = (
        rows(
            drop_boilerplate(pages, col("host"), 0.5, 2, count_distinct),
            "doc_id",
            "text",
        )
        for count_distinct in (False, True)
    )
    other_rows = [(10, "a"), (11, "b"), (12, None), (13, None)]
    assert counted_per_row == [(doc_id, "") for doc_id in range(10)] + other_rows
    assert counted_once == [(doc_id, "story") for doc_id in range(10)] + other_rows


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(make_corpus(spark, []), col("host")).collect() == []


def test_extracts_host_from_url(spark):
    urls = ["https://Blog.Example.org:8080/a?b", "not a url", None]
    hosts = make_corpus(spark, enumerate(urls)).select(extract_host("text")).collect()
    assert [row[0] for row in hosts] == ["blog.example.org", None, None]
