"""Identity migration: deduplicate artists and tracks that differ only in case.

Variants in a group are ranked by most plays, then lowest id, using play counts from before the
merge. The top-ranked variant is the *survivor*, and all references to the others are remapped to
it. Using one ranking per group makes the result independent of row order.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    min_by,
    xxhash64,
)

from playledger.functions.names import first_non_empty, first_non_null
from playledger.operators.joins import fact_lookup, lookup, salted_lookup
from playledger.operators.ranking import first_per_group, rank_by_count
from playledger.operators.screening import flag_join_candidates, split_join_candidates
from playledger.plans.loading.monthly_counts import rebuild_monthly_counts_if_exists
from playledger.plans.quality.gates import check_case_duplicates, failed_checks
from playledger.plans.runs import (
    RunReport,
    job,
    clone_warehouse,
    begin_warehouse_transaction,
)
from playledger.plans.star import (
    read_keyed_artists,
    read_keyed_tracks,
    with_track_plays,
)
from playledger.session import concurrently
from playledger.sizing import is_small
from playledger.sources.schemas import (
    DIM_ARTIST,
    DIM_TRACK,
    FACT_PLAY,
    FACT_TOP,
    TRACK_LIBRARY,
)
from playledger.sources.scratch import materialize
from playledger.sources.store import Draft, Tables
from playledger.sources.table import Table

_PLAY_DEDUP_KEY = ["played_uts", "listener_id", "survivor_id"]


def _with_survivor(
    df: DataFrame, group_cols: Sequence[str], id_col: str, scan: DataFrame | None = None
) -> DataFrame:
    """Add each row's ranking key, ``standing``, and its group's size and survivor id.

    If a source ``scan`` containing the group columns is given, skewed groups are salted.
    """
    df = df.selectExpr("*", f"struct(-plays AS behind, {id_col} AS id) AS standing")
    groups = df.groupBy(*group_cols).agg(
        min_by(id_col, "standing").alias("survivor_id"), count("*").alias("variants")
    )
    if scan is None:
        return lookup(df, groups, group_cols)
    return salted_lookup(df, groups, group_cols, id_col, scan)


def get_tracks_with_play_counts(tables: Tables) -> DataFrame:
    """Return all tracks with their key and play count, materialized for reuse."""
    return materialize(with_track_plays(read_keyed_tracks(tables), tables))


def get_artists_with_name_identity(tables: Tables) -> DataFrame:
    """Return all artists with their case-insensitive name as ``identity``."""
    return read_keyed_artists(tables).withColumn("identity", col("artist_key"))


def rank_artist_variants(artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the artists with their play count, ranking key and survivor per ``identity``."""
    play_counts = tracks.groupBy("artist_id").agg(F.sum("plays").alias("plays"))
    artists_with_plays = artists.join(play_counts, "artist_id", "left").fillna(
        {"plays": 0}
    )
    return materialize(
        _with_survivor(artists_with_plays, ["identity"], "artist_id", scan=artists)
    )


def rank_track_variants(artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add the ranking key and survivor to tracks that already have play counts.

    Tracks are grouped by key and artist identity, falling back to artist id for missing artists.
    """
    identities = artists.select("artist_id", "identity")
    tracks_with_owner = salted_lookup(
        tracks, identities, "artist_id", "track_id", tracks, "left"
    ).withColumn(
        "owner",
        expr("coalesce(concat('identity ', identity), concat('id ', artist_id))"),
    )
    ranked = _with_survivor(tracks_with_owner, ["owner", "track_key"], "track_id")
    return materialize(ranked.drop("owner", "identity", "track_key"))


def variants(tables: Tables, artists: DataFrame) -> list[DataFrame]:
    """Run :func:`rank_artist_variants` and :func:`rank_track_variants` concurrently.

    ``artists`` must have an ``identity`` column.
    """
    tracks = get_tracks_with_play_counts(tables)
    return concurrently(
        tables.spark,
        lambda: rank_artist_variants(artists, tracks),
        lambda: rank_track_variants(artists, tracks),
    )


def _remap_ids(
    df: DataFrame, salt_col: str, **variants_by_column: DataFrame
) -> DataFrame:
    """Replace each named id column with its survivor id, keeping the original as ``old_<column>``."""
    remapped = df
    for column, variants_df in variants_by_column.items():
        id_mapping = variants_df.where(f"{column} != survivor_id").select(
            column, "survivor_id"
        )
        id_exprs = {
            f"old_{column}": col(column),
            column: coalesce("survivor_id", column),
        }
        joined = fact_lookup(remapped, id_mapping, column, salt_col, "left", scan=df)
        remapped = joined.withColumns(id_exprs).drop("survivor_id")
    return remapped


def merge_duplicate_artists(txn: Draft, artists: DataFrame) -> None:
    """Keep the surviving artists, filling a missing platform id or mbid from their duplicates."""
    merged = artists.groupBy(col("survivor_id").alias("artist_id")).agg(
        min_by("artist_name", "standing").alias("artist_name"),
        coalesce(first_non_empty("mbid", "standing"), min_by("mbid", "standing")).alias(
            "mbid"
        ),
        first_non_null("platform_artist_id", "standing").alias("platform_artist_id"),
    )
    txn.overwrite(DIM_ARTIST, merged)


def merge_duplicate_tracks(txn: Draft, artists: DataFrame, tracks: DataFrame) -> None:
    """Keep the surviving tracks, with remapped artist ids and each group's first non-null values."""
    value_cols = ("track_name", "album", "artist_id", "platform_track_id")
    remapped = _remap_ids(
        tracks.withColumnRenamed("survivor_id", "id"), "track_id", artist_id=artists
    )
    merged = remapped.groupBy(col("id").alias("track_id")).agg(
        *(first_non_null(name, "standing").alias(name) for name in value_cols)
    )
    txn.overwrite(DIM_TRACK, merged)


def _with_track_survivor_id(
    df: DataFrame, tracks: DataFrame, salt_col: str
) -> DataFrame:
    """Add ``survivor_id`` to rows with a track. Only tracks that have variants are joined."""
    duplicate_tracks = tracks.where("variants > 1").select(
        "track_id", "survivor_id", "plays"
    )
    joined = fact_lookup(df, duplicate_tracks, "track_id", salt_col, "left")
    return joined.withColumn("survivor_id", coalesce("survivor_id", "track_id"))


def _find_duplicate_plays(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Find duplicate plays per listener, second and stored track, with each group's ``kept_id``."""
    kept_id = expr("min_by(play_id, struct(-plays, track_id, play_id)) AS kept_id")
    duplicates = (
        plays.groupBy(*_PLAY_DEDUP_KEY)
        .agg(kept_id, count("*").alias("count"))
        .where("count > 1")
    )
    return lookup(
        duplicates, tracks.selectExpr("track_id AS survivor_id"), "survivor_id", "semi"
    )


def _find_affected_plays(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return a superset of the plays that need remapping or share a listener and second.

    No other play can change. To find them, only a hash of the listener and timestamp is shuffled.
    """
    if is_small(plays):
        return plays
    plays = plays.withColumn("second", xxhash64("listener_id", "played_uts"))
    duplicate_hashes = materialize(plays.groupBy("second").count().where("count > 1"))
    flagged = flag_join_candidates(plays, duplicate_hashes, ["second"], "shares")
    flagged = flag_join_candidates(
        flagged, tracks.where("track_id != survivor_id"), ["track_id"], "moves"
    )
    candidates = flagged.where("shares OR moves")
    return materialize(
        candidates.select("play_id", "listener_id", "played_uts", "track_id")
    )


def remap_plays(txn: Draft, tracks: DataFrame) -> DataFrame:
    """Remap plays to surviving tracks, drop the resulting duplicates, and return the changes.

    Among duplicates, the play with the top-ranked track is kept, with ties broken by lowest
    ``play_id``. Plays whose track is missing from the dimension are never deduplicated. Duplicates
    are found by aggregation, and only year partitions with changes are rewritten.
    """
    plays = _with_track_survivor_id(
        _find_affected_plays(txn.read(FACT_PLAY), tracks), tracks, "play_id"
    )
    changes = materialize(
        lookup(
            plays,
            materialize(_find_duplicate_plays(plays, tracks)),
            _PLAY_DEDUP_KEY,
            "left",
        )
        .where("play_id != kept_id OR track_id != survivor_id")
        .selectExpr(
            "play_id",
            "track_id AS old_track_id",
            "survivor_id AS new_track_id",
            "if(play_id != kept_id, 'dropped', 'moved') AS action",
            "kept_id",
            "played_uts",
        )
    )
    years = FACT_PLAY.periods_of(changes)
    if years:
        candidates, unaffected = split_join_candidates(
            txn.read(FACT_PLAY, years), changes, ["play_id"]
        )
        remaining = (
            candidates.join(
                changes.select("play_id", "new_track_id", "action"), "play_id", "left"
            )
            .where("action IS DISTINCT FROM 'dropped'")
            .withColumn("track_id", coalesce("new_track_id", "track_id"))
            .select(*unaffected.columns)
        )
        txn.overwrite(FACT_PLAY, remaining.union(unaffected), years)
    return changes


def remap_snapshots(txn: Draft, artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Remap snapshot rows to survivors and return the changes. No row is dropped or renumbered."""
    slots = _remap_ids(txn.read(FACT_TOP), "top_id", artist_id=artists, track_id=tracks)
    txn.overwrite(FACT_TOP, slots)
    return slots.where(
        "artist_id != old_artist_id OR track_id != old_track_id"
    ).selectExpr(
        "top_id",
        "old_artist_id",
        "artist_id AS new_artist_id",
        "old_track_id",
        "track_id AS new_track_id",
    )


def remap_library_flags(txn: Draft, tracks: DataFrame) -> None:
    """Keep one library row per listener and surviving track, flagged saved if any variant was."""
    library = _remap_ids(txn.read(TRACK_LIBRARY), "listener_id", track_id=tracks)
    order_by = [desc_nulls_last("in_library"), asc_nulls_last("added_at")]
    txn.overwrite(
        TRACK_LIBRARY, first_per_group(library, ["listener_id", "track_id"], order_by)
    )


def _summarize_row_counts(table: Table, **named_dfs: DataFrame) -> DataFrame:
    """Return one row with the table name and the row count of each named DataFrame."""
    tagged_dfs = (
        df.select(lit(name).alias("figure")) for name, df in named_dfs.items()
    )
    count_exprs = (f"count_if(figure = '{name}') AS {name}" for name in named_dfs)
    return reduce(DataFrame.union, tagged_dfs).selectExpr(
        f"'{table.name}' AS table_name", *count_exprs
    )


def fold(txn: Draft, artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Merge the :func:`variants` across all five tables and return summary counts per table."""
    tables = (DIM_ARTIST, DIM_TRACK, FACT_PLAY, FACT_TOP, TRACK_LIBRARY)
    before = {table: txn.read(table) for table in tables}
    changes, *_ = concurrently(
        txn.spark,
        lambda: remap_plays(txn, tracks),
        lambda: merge_duplicate_artists(txn, artists),
        lambda: merge_duplicate_tracks(txn, artists, tracks),
        lambda: remap_snapshots(txn, artists, tracks),
        lambda: remap_library_flags(txn, tracks),
    )
    rebuild_monthly_counts_if_exists(txn)
    library = lookup(before[TRACK_LIBRARY], tracks, "track_id")
    merged_groups = {
        DIM_ARTIST: artists.where("variants > 1 AND artist_id = survivor_id"),
        DIM_TRACK: tracks.where("variants > 1 AND track_id = survivor_id"),
        FACT_PLAY: changes.where("action = 'dropped'").select("kept_id").distinct(),
        FACT_TOP: FACT_TOP.empty(txn.spark),
        TRACK_LIBRARY: library.groupBy("listener_id", "survivor_id")
        .count()
        .where("count > 1"),
    }
    totals = (
        _summarize_row_counts(
            table,
            rows_before=before[table],
            groups_folded=merged_groups[table],
            rows_after=txn.read(table),
        )
        for table in tables
    )
    return reduce(DataFrame.union, totals)


@job
def run_case_fold(spark: SparkSession, warehouse: str) -> RunReport:
    """Deduplicate both dimensions and remap plays, snapshots and library flags in one transaction.

    Nothing is published if case duplicates remain. The report's rows are the remaining tracks with
    their artist and play count. Its ``totals`` detail gives each table's row counts before and
    after, and its merged group count.
    """
    txn = begin_warehouse_transaction(spark, warehouse)
    totals = fold(txn, *variants(txn, get_artists_with_name_identity(txn)))
    failures = failed_checks(check_case_duplicates(txn))
    if not failures:
        txn.publish()
    tracks_with_artist = lookup(
        txn.read(DIM_TRACK), txn.read(DIM_ARTIST), "artist_id", "left"
    )
    remaining = with_track_plays(tracks_with_artist, txn).select(
        "track_id",
        "track_name",
        "artist_id",
        "artist_name",
        "album",
        "platform_track_id",
        "plays",
    )
    return RunReport(
        remaining, not failures, failures=failures, details={"totals": totals}
    )


def case_fold_migration(spark: SparkSession, location: str) -> DataFrame:
    """Migrate a copy of the warehouse and return the tracks that remain."""
    return run_case_fold(spark, clone_warehouse(spark, location)).rows


def case_fold_report(spark: SparkSession, location: str) -> DataFrame:
    """Migrate a copy of the warehouse and return each table's merged group and row counts."""
    return run_case_fold(spark, clone_warehouse(spark, location)).details["totals"]


def artist_case_survivors(spark: SparkSession, location: str) -> DataFrame:
    """Return artists whose names differ only in case, ranked per group with the survivor first."""
    tables = Tables(spark, location)
    tracks = with_track_plays(tables.read(DIM_TRACK), tables)
    duplicate_artists = rank_artist_variants(
        get_artists_with_name_identity(tables), tracks
    ).where("variants > 1")
    platform_ids = duplicate_artists.groupBy("artist_key").agg(
        first_non_null("platform_artist_id", "standing").alias("merged_platform_id")
    )
    ranked = rank_by_count(duplicate_artists, ["artist_key"], "plays", "artist_id")
    return lookup(ranked, platform_ids, "artist_key").selectExpr(
        "artist_id",
        "artist_key",
        "artist_name",
        "plays",
        "int(rank) AS group_rank",
        "survivor_id",
        "merged_platform_id",
    )


def play_repoint_after_fold(spark: SparkSession, location: str) -> DataFrame:
    """Remap the plays in a copy of the warehouse and return those that are moved or dropped."""
    txn = Draft(spark, clone_warehouse(spark, location))
    changes = remap_plays(
        txn,
        rank_track_variants(
            get_artists_with_name_identity(txn), get_tracks_with_play_counts(txn)
        ),
    )
    txn.publish()
    return changes.drop("kept_id", "played_uts")


def snapshot_repoint_after_fold(spark: SparkSession, location: str) -> DataFrame:
    """Remap the snapshots in a copy of the warehouse and return the rows whose ids change."""
    txn = Draft(spark, clone_warehouse(spark, location))
    changes = remap_snapshots(txn, *variants(txn, get_artists_with_name_identity(txn)))
    txn.publish()
    return changes
