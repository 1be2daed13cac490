"""Parse and flatten raw JSON pages. This is the only module that depends on the source formats.

Each body is parsed with its declared schema. The few that do not match are reparsed as VARIANT,
which is slower but distinguishes an array from a single object and nulls out a malformed element
instead of dropping its page. Invalid JSON yields no items, even if it is partially readable.

The ``*_rows`` functions return one row per element, with a 1-based ``item_pos``, plus one row with
``item_pos`` 0 for the page itself, so a single parse produces the data, page counts and rejected
records. Rejected rows include a ``reason`` and their ``content``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    json_array_length,
    lit,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from playledger.functions.utc import parse_utc_timestamp
from playledger.sizing import repartition_if_small

IS_PAGE = "item_pos = 0"
IS_UNREADABLE = "reason = 'unreadable_page'"
IS_REJECTED = "reason IS NOT NULL"
IS_PLAY = "played_uts IS NOT NULL"

# Read schemas for a history item, an artist or track entry, and a library item.
_PLAY = """struct<
    name: string, mbid: string, date: struct<uts: string>,
    artist: struct<`#text`: string, mbid: string>, album: struct<`#text`: string>
>"""
_ENTRY = """struct<
    id: string, name: string,
    artists: array<struct<id: string, name: string>>, album: struct<name: string>
>"""
_SAVE = f"struct<added_at: string, track: {_ENTRY}>"

# Schemas for the pages that contain those items.
_PLAY_PAGE = f"""struct<
    recenttracks: struct<track: array<{_PLAY}>, `@attr`: struct<totalPages: string>>
>"""
_SINGLE_PLAY_PAGE = _PLAY_PAGE.replace(f"array<{_PLAY}>", _PLAY)
_TOP_PAGE = f"struct<items: array<{_ENTRY}>>"
_LIBRARY_PAGE = f"struct<items: array<{_SAVE}>, total: bigint, next: string>"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def _wrap_body() -> Column:
    """Wrap the body in a JSON object as ``doc``, followed by the sentinel field ``ended``.

    Spark's parsers stop after the first value and would accept trailing text. To rule that out, the
    body must form a one-element array when bracketed, and the object parser must reach ``ended``.
    """
    is_single_value = json_array_length(concat(lit("["), "body", lit("]"))) == 1
    return when(is_single_value, concat(lit('{"doc":'), "body", lit(',"ended":true}')))


def _parse_body(schema: str) -> Column:
    return from_json(
        _wrap_body(), f"doc {schema}, ended boolean, misfit string", _STRICT_JSON
    )


def _matches_schema(parsed: Column) -> Column:
    return parsed.ended & parsed.misfit.isNull()


def _parse_single_play_page() -> Column:
    """Parse a page whose ``track`` is a single object, normalizing it to a one-element array.

    Unlike VARIANT parsing, this tolerates duplicate keys, consistent with the array schema parser.
    """

    def wrap_track_in_array(parsed: Column) -> Column:
        items = array(parsed.doc.recenttracks.track)
        return when(
            _matches_schema(parsed), parsed.doc.withField("recenttracks.track", items)
        )

    return transform(array(_parse_body(_SINGLE_PLAY_PAGE)), wrap_track_in_array)[0]


def _parse_as_variant() -> Column:
    """Parse the wrapped body as VARIANT, returning null for invalid JSON."""
    parsed = array(try_parse_json(_wrap_body()))
    return get(
        F.filter(parsed, lambda doc: try_variant_get(doc, "$.ended", "boolean")), 0
    )


def _with_parsed_body(pages: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add the parsed body as column ``name``, parsing each page once and using all cores.

    Exploding a one-element array stops the optimizer from inlining the parse into later filters.
    """
    return repartition_if_small(pages, "object_key").withColumn(
        name, explode(array(parsed))
    )


def _decode_pages(
    pages: DataFrame, schema: str, *columns: str, fallbacks: Sequence[Column] = ()
) -> DataFrame:
    """Parse each body and add ``columns`` and ``item_count``, which is null for unreadable pages.

    ``columns`` must include ``items``. They are SQL expressions over ``doc`` (the body parsed with
    ``schema``) and ``misfit`` (the VARIANT of a valid body that does not match the schema).
    ``fallbacks`` are additional parsers to try on a schema mismatch.
    """
    matches_schema = _matches_schema(col("typed"))
    recovered = coalesce(try_variant_get("misfit", "$.doc", schema), *fallbacks)
    return (
        _with_parsed_body(pages, "typed", _parse_body(schema))
        .withColumn("misfit", when(matches_schema, None).otherwise(_parse_as_variant()))
        .withColumn("doc", when(matches_schema, col("typed.doc")).otherwise(recovered))
        .selectExpr(*pages.columns, *columns)
        .withColumn("item_count", array_size("items"))
    )


def _history_items_sql(variant: str, item_schema: str) -> str:
    """Build SQL for a history page's items. The API returns a single item as a bare object."""
    array_sql, object_sql = (
        f"try_variant_get({variant}, '$.doc.recenttracks.track', '{schema}')"
        for schema in (f"array<{item_schema}>", item_schema)
    )
    return f"coalesce({array_sql}, if({object_sql} IS NULL, NULL, array({object_sql})))"


def _entry_sql(entry: str, text: str) -> str:
    """Build SQL for an artist or track entry. A non-null, non-object value gets all-null fields."""
    empty_entry_sql = f"variant_get(parse_json('{{}}'), '$', '{_ENTRY}')"
    return f"coalesce({entry}, if({text} IS NULL, NULL, {empty_entry_sql}))"


def _platform_items_sql(text_schema: str, item_sql: str) -> str:
    """Build SQL for ``items``, rebuilding each with ``item_sql`` on a schema mismatch.

    ``item_sql`` can reference the parsed ``item`` and its raw ``text``.
    """
    texts_sql = f"try_variant_get(misfit, '$.doc.items', 'array<{text_schema}>')"
    rebuilt_sql = f"zip_with(doc.items, {texts_sql}, (item, text) -> {item_sql})"
    return f"if(misfit IS NULL, doc.items, {rebuilt_sql}) AS items"


def _parse_digits_sql(text: str, max_digits: int) -> str:
    """Build SQL that casts a string of 1 to ``max_digits`` digits to bigint, otherwise null."""
    return rf"if({text} RLIKE r'\A[0-9]{{1,{max_digits}}}\z', bigint({text}), NULL)"


def _explode_items(decoded: DataFrame, reject_reason_sql: str) -> DataFrame:
    """Return one row per page and per ``item``, flagging invalid items by ``reject_reason_sql``."""
    page_cols = [name for name in decoded.columns if name not in ("body", "items")]
    reason = f"if({IS_PAGE}, if(item_count IS NULL, 'unreadable_page', NULL), {reject_reason_sql})"
    content = f"if({IS_REJECTED}, coalesce(content, to_json(item)), NULL)"
    return (
        decoded.selectExpr(
            *page_cols, "items", "if(items IS NULL, body, NULL) AS content"
        )
        .selectExpr(
            *page_cols,
            "content",
            "posexplode(concat(array(NULL), coalesce(items, array()))) AS (item_pos, item)",
        )
        .withColumn("reason", expr(reason))
        .withColumn("content", expr(content))
    )


def decode_play_pages(pages: DataFrame) -> DataFrame:
    """Parse history pages, adding ``items`` and the source-reported ``total_pages``."""
    return _decode_pages(
        pages,
        _PLAY_PAGE,
        f"coalesce(doc.recenttracks.track, {_history_items_sql('misfit', _PLAY)}) AS items",
        f"{_parse_digits_sql('doc.recenttracks.`@attr`.totalPages', 9)} AS total_pages",
        fallbacks=[_parse_single_play_page()],
    )


def decode_top_pages(pages: DataFrame) -> DataFrame:
    """Parse top list pages, adding ``items`` in rank order."""
    return _decode_pages(
        pages, _TOP_PAGE, _platform_items_sql("string", _entry_sql("item", "text"))
    )


def decode_library_pages(pages: DataFrame) -> DataFrame:
    """Parse library pages, adding ``items``, the library's ``total`` and an ``is_last`` flag."""
    item_sql = f"named_struct('added_at', item.added_at, 'track', {_entry_sql('item.track', 'text.track')})"
    items = _platform_items_sql(
        "struct<track: string>", f"if(item IS NULL, NULL, {item_sql})"
    )
    columns = (items, "doc.total AS total", "doc.next IS NULL AS is_last")
    return _decode_pages(pages, _LIBRARY_PAGE, *columns)


def untyped_play_items(pages: DataFrame) -> DataFrame:
    """Return one row per history page element, as a VARIANT ``item`` with all source fields."""
    track_as = "try_variant_get(doc, '$.doc.recenttracks.track', '{}')".format
    items = f"coalesce({track_as('array<variant>')}, array({track_as('variant')}))"
    return (
        _with_parsed_body(pages, "doc", _parse_as_variant())
        .withColumn("item", explode(expr(items)))
        .where("item IS NOT NULL")
        .drop("body", "doc")
    )


def play_rows(pages: DataFrame) -> DataFrame:
    """Flatten history pages into page and item rows, defaulting null text fields to ''.

    An item is a play only if it has a valid timestamp. The currently playing track has no date and
    is rejected as ``undated``.
    """
    timestamp_sql = _parse_digits_sql("item.date.uts", 10)
    reject_reason_sql = f"""
        CASE WHEN item.date.uts IS NULL THEN 'undated' WHEN {timestamp_sql} IS NULL THEN 'bad_instant' END
    """
    return _explode_items(decode_play_pages(pages), reject_reason_sql).selectExpr(
        "* EXCEPT (item, item_count)",
        f"{timestamp_sql} AS played_uts",
        "coalesce(item.name, '') AS track_name",
        "coalesce(item.artist.`#text`, '') AS artist_name",
        "coalesce(item.album.`#text`, '') AS album",
        "coalesce(item.mbid, '') AS track_mbid",
        "coalesce(item.artist.mbid, '') AS artist_mbid",
    )


def raw_plays(pages: DataFrame) -> DataFrame:
    """Return all plays in the history pages, including duplicates."""
    return play_rows(pages).where(IS_PLAY).drop("reason", "content", "total_pages")


def top_rows(pages: DataFrame) -> DataFrame:
    """Flatten top lists into page and item rows. A track is credited to its first artist only."""
    first_artist = "get(item.artists, 0)"
    reject_reason_sql = f"""
        CASE WHEN item_kind NOT IN ('artist', 'track') THEN 'unknown_kind'
             WHEN item IS NULL THEN 'null_element'
             WHEN item.name IS NULL THEN 'no_name'
             WHEN item_kind = 'track' AND {first_artist}.name IS NULL THEN 'no_artist' END
    """
    return _explode_items(decode_top_pages(pages), reject_reason_sql).selectExpr(
        "*",
        f"if(item_kind = 'track', {first_artist}.name, item.name) AS artist_name",
        f"if(item_kind = 'track', {first_artist}.id, item.id) AS platform_artist_id",
        "if(item_kind = 'track', item.name, NULL) AS track_name",
        "if(item_kind = 'track', item.album.name, NULL) AS album",
        "if(item_kind = 'track', item.id, NULL) AS platform_track_id",
    )


def library_rows(pages: DataFrame) -> DataFrame:
    """Flatten the library into page and item rows. A track is credited to its first artist only."""
    first_artist = "get(item.track.artists, 0)"
    reject_reason_sql = f"""
        CASE WHEN item.track IS NULL THEN 'null_element'
             WHEN item.track.name IS NULL THEN 'no_name'
             WHEN {first_artist}.name IS NULL THEN 'no_artist' END
    """
    return (
        _explode_items(decode_library_pages(pages), reject_reason_sql)
        .selectExpr(
            "*",
            "item.track.name AS track_name",
            f"{first_artist}.name AS artist_name",
            "item.track.id AS platform_track_id",
        )
        .withColumn("added_at", parse_utc_timestamp("item.added_at"))
    )
