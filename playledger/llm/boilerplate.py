"""Line deduplication by per-host document frequency, using only DataFrame operations.

A line is boilerplate for a host if it appears on too large a fraction of that host's pages. The
same line may be valid content on another host.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    get,
    inline,
    lit,
    log2,
    lower,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from playledger.llm.columns import let
from playledger.operators.joins import fact_lookup, lookup

BOILERPLATE_RATIO = 0.02
# On a small site every line exceeds the ratio, so also require a minimum page count.
MIN_PAGES = 5


def extract_host(url: Column | str) -> Column:
    """Return the lower-case host of a URL, or null if it has none or cannot be parsed."""
    return lower(try_parse_url(url, lit("HOST")))


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(" \t\r")))


def _sorted_array_contains(sorted_array: Column, key: Column) -> Column:
    """Test membership by binary search, which scales to long pages and large boilerplate lists."""

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, next_index) <= key, next_index).otherwise(index)

    bits = sequence(log2(size(sorted_array)).cast("int"), lit(0))
    return get(sorted_array, aggregate(bits, lit(0), search_step)) == key


def find_boilerplate(
    pages: DataFrame,
    host: Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    copies_once: bool = False,
) -> DataFrame:
    """Return boilerplate lines as host, line_key (a 64-bit hash), line_pages and host_pages.

    Both counts use map-side partial aggregation, so skewed hosts or lines add little shuffle cost.
    """
    keys = array_distinct(transform(split("text", "\n"), _hash_line))
    hashed_pages = pages.select(host.alias("host"), keys.alias("keys")).where(
        "host IS NOT NULL"
    )
    if copies_once:
        hashed_pages = hashed_pages.distinct()
    # With a plain explode, Spark would add an empty-array filter that hashes every line again.
    line_counts = (
        hashed_pages.select("host", explode_outer("keys").alias("line_key"))
        .where(col("line_key") != _hash_line(lit("")))
        .groupBy("host", "line_key")
        .agg(count("*").alias("line_pages"))
        .where(col("line_pages") >= min_pages)
    )
    host_counts = hashed_pages.groupBy("host").agg(count("*").alias("host_pages"))
    return lookup(line_counts, host_counts, "host").where(
        expr("line_pages / host_pages") > ratio
    )


def drop_boilerplate(
    pages: DataFrame,
    host: Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    copies_once: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of the pages of its ``host``.

    Returns all input rows and columns, plus ``n_lines`` and ``n_dropped``, which overwrite existing
    columns of those names. Lines are split on line feeds and compared after trimming spaces, tabs
    and carriage returns; retained lines keep their content and order. A line counts once per page.
    Lines with a frequency of exactly ``ratio`` are kept, as are blank lines and lines on fewer than
    ``min_pages`` pages.

    Every row counts as a page of its host, including duplicates and rows without text. Null text
    stays null and has zero lines, and pages with a null host are unchanged. Texts are never
    truncated, and empty input produces empty output.

    By default, a page duplicated often enough on a host loses all its lines in every copy. With
    ``copies_once``, a host's pages with the same lines count as one, preserving their content so
    that document deduplication can keep one copy.

    A host has fewer boilerplate lines than ``1 / ratio`` times its mean lines per page, so its list
    does not grow with page count. Texts are not shuffled if the combined lists are small enough to
    broadcast; otherwise they are shuffled once, with skewed hosts salted.
    """
    boilerplate_by_host = (
        find_boilerplate(pages, host, ratio, min_pages, copies_once)
        .groupBy("host")
        .agg(sort_array(collect_list("line_key")).alias("boilerplate"))
    )
    packed = pages.select(
        struct("*").alias("page"), host.alias("host"), col("doc_id").alias("spread")
    )
    page = col("page")
    boilerplate = col("boilerplate")

    def is_content(line: Column) -> Column:
        return boilerplate.isNull() | ~let(
            _hash_line(line), lambda key: _sorted_array_contains(boilerplate, key)
        )

    def build_result(lines: Column, kept_lines: Column) -> Column:
        n_lines, n_kept = (
            coalesce(array_size(arr), lit(0)) for arr in (lines, kept_lines)
        )
        return struct(
            array_join(kept_lines, "\n").alias("text"),
            n_lines.cast("long").alias("n_lines"),
            (n_lines - n_kept).cast("long").alias("n_dropped"),
        )

    result = let(
        split(page.text, "\n"),
        lambda lines: let(
            F.filter(lines, is_content),
            lambda kept_lines: build_result(lines, kept_lines),
        ),
    )
    for name in ("text", "n_lines", "n_dropped"):
        page = page.withField(name, col(name))
    return (
        fact_lookup(packed, boilerplate_by_host, "host", "spread", "left")
        .select("page", inline(array(result)))
        .select(page.alias("page"))
        .select("page.*")
    )
