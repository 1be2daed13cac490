"""Raw layer audits for ingestion completeness and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    count,
    count_if,
    expr,
    schema_of_variant,
)

from playledger.functions.ranges import TIME_RANGES
from playledger.operators.joins import lookup
from playledger.sources.pages import (
    decode_library_pages,
    decode_play_pages,
    decode_top_pages,
    untyped_play_items,
)
from playledger.sources.schemas import (
    ITEM_KINDS,
    LIBRARY_PAGES,
    PLAY_PAGES,
    PLAY_RUN_KEY,
    TOP_PAGES,
    WEEKLY_RUN_KEY,
)
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables


def check_run_completeness(pages: DataFrame) -> DataFrame:
    """Check that every expected page of each history run was ingested and is readable.

    Uses the maximum page count reported by the source, since it can grow during a run. The first
    missing page is either page 1 or follows an ingested page, so only those candidates are checked,
    regardless of the reported count.
    """
    pages = materialize(pages.select(*PLAY_RUN_KEY, "page_no", "total_pages"))
    runs = pages.groupBy(*PLAY_RUN_KEY).agg(
        count("*").alias("landed_pages"),
        count("total_pages").alias("readable_pages"),
        F.max("total_pages").alias("expected_pages"),
    )
    candidates_sql = "stack(3, bigint(page_no), true, page_no + 1L, false, 1L, false) AS (number, landed)"
    page_coverage = (
        lookup(pages.where("total_pages IS NOT NULL"), runs, PLAY_RUN_KEY)
        .selectExpr(*PLAY_RUN_KEY, "expected_pages", candidates_sql)
        .where("number BETWEEN 1 AND expected_pages")
        .groupBy(*PLAY_RUN_KEY, "number")
        .agg(bool_or("landed").alias("landed"))
        .groupBy(*PLAY_RUN_KEY)
        .agg(
            count_if("landed").alias("found"),
            expr("min(if(landed, NULL, number)) AS first_missing"),
        )
    )
    return runs.join(page_coverage, PLAY_RUN_KEY, "left").selectExpr(
        *runs.columns,
        "expected_pages - coalesce(found, 0) AS missing_pages",
        "first_missing",
        "expected_pages <=> coalesce(found, 0) AS complete",
    )


def play_run_completeness(spark: SparkSession, location: str) -> DataFrame:
    """Return the landed, readable, expected and missing page counts for each history run."""
    return check_run_completeness(
        decode_play_pages(Tables(spark, location).read(PLAY_PAGES))
    )


def weekly_run_completeness(spark: SparkSession, location: str) -> DataFrame:
    """Check that each weekly run contains all six top lists and the full library."""
    tables = Tables(spark, location)
    top_lists = decode_top_pages(tables.read(TOP_PAGES)).selectExpr(
        *WEEKLY_RUN_KEY, "item_count AS list_length"
    )
    library_pages = decode_library_pages(tables.read(LIBRARY_PAGES)).select(
        *WEEKLY_RUN_KEY, "item_count", "total", "is_last"
    )
    num_lists = len(ITEM_KINDS) * len(TIME_RANGES)
    return (
        top_lists.unionByName(library_pages, allowMissingColumns=True)
        .groupBy(*WEEKLY_RUN_KEY)
        .agg(
            expr("count(list_length) AS top_lists"),
            expr("coalesce(sum(item_count), 0) AS saved_items"),
            expr("max(total) FILTER (WHERE item_count IS NOT NULL) AS saved_total"),
            expr("count_if(is_last AND item_count IS NOT NULL) > 0 AS last_page_seen"),
        )
        .withColumn(
            "complete",
            expr(
                f"top_lists = {num_lists} AND saved_items <=> saved_total AND last_page_seen"
            ),
        )
    )


def _extract_json_fields(items: DataFrame) -> DataFrame:
    """Flatten the VARIANT ``item`` two levels deep into one row per ``path`` and ``json_type``.

    The type is inferred from the first character of the serialized JSON value.
    """
    as_map = "try_cast({} AS map<string, variant>)".format
    nested_sql = f"coalesce(map_entries({as_map('value')}), array())"
    flatten_sql = f"""
        inline(array_prepend(
            transform({nested_sql}, sub -> struct(concat(key, '.', sub.key) AS path, sub.value AS v)),
            struct(key AS path, value AS v)
        ))
    """
    json_type_sql = """
        CASE left(to_json(v), 1)
            WHEN '"' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number'
        END AS json_type
    """
    other_cols = [name for name in items.columns if name != "item"]
    return (
        items.selectExpr(*other_cols, f"explode({as_map('item')})")
        .selectExpr(*other_cols, flatten_sql)
        .selectExpr(*other_cols, "path", json_type_sql)
        .distinct()
    )


def raw_schema_drift(spark: SparkSession, location: str) -> DataFrame:
    """Profile raw history item fields two levels deep: type, frequency, and first and last run.

    Loads ignore unknown fields and default missing ones to blank, so schema drift would otherwise
    go undetected. Items are counted by schema, and only one sample per schema is flattened.
    """
    items = untyped_play_items(Tables(spark, location).read(PLAY_PAGES))
    schema_stats = materialize(
        items.groupBy(schema_of_variant("item").alias("shape")).agg(
            any_value("item").alias("item"),
            count("*").alias("items"),
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
        )
    ).where("startswith(shape, 'OBJECT')")
    total_items = schema_stats.agg(F.sum("items")).scalar()
    return (
        _extract_json_fields(schema_stats)
        .groupBy("path", "json_type")
        .agg(
            F.sum("items").alias("items"),
            (F.sum("items") / total_items).alias("share"),
            F.min("first_run_at").alias("first_run_at"),
            F.max("last_run_at").alias("last_run_at"),
        )
    )
