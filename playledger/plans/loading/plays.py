"""Load plays into the fact table.

A play's natural key is its listener, timestamp, artist key and track key. All loads go through
:func:`load_plays` and differ only in the plays they pass in.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from playledger.functions.names import PLAY_KEY
from playledger.operators.joins import semi_join, salted_lookup
from playledger.operators.screening import filter_join_candidates
from playledger.plans.admission import resolve_artist_aliases, drop_quarantined
from playledger.plans.loading.dimensions import (
    ARTISTS,
    TRACKS,
    insert_hours,
    merge_name_dimensions,
    with_time_id,
)
from playledger.plans.loading.ids import with_new_ids
from playledger.plans.loading.monthly_counts import increment_monthly_counts
from playledger.plans.star import read_near_batch, read_tracks_with_artists
from playledger.session import concurrently
from playledger.sources.schemas import FACT_PLAY
from playledger.sources.scratch import materialize
from playledger.sources.store import Draft, Tables

PLAY_SECOND_KEY = ["listener_id", "played_uts"]


def deduplicate_plays(plays: DataFrame, aggregates: Sequence[Column] = ()) -> DataFrame:
    """Return the distinct play keys, with ``aggregates`` computed over each key's mentions."""
    if aggregates:
        return plays.groupBy(*PLAY_KEY).agg(*aggregates)
    return plays.select(*PLAY_KEY).distinct()


def find_new_plays(
    tables: Tables, plays: DataFrame, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Return the :func:`deduplicate_plays` rows with no case-insensitive match in the fact table.

    The fact table is filtered to the batch's time range and timestamps before the dimension join.
    Fact rows with a missing track or artist never match.
    """
    facts_in_range = read_near_batch(tables, FACT_PLAY, plays)
    candidates = semi_join(
        filter_join_candidates(facts_in_range, plays, PLAY_SECOND_KEY),
        plays,
        PLAY_SECOND_KEY,
    )
    keyed = salted_lookup(
        candidates,
        read_tracks_with_artists(tables),
        "track_id",
        spread="play_id",
        scan=facts_in_range,
    )
    existing_keys = keyed.select(*PLAY_KEY).distinct()
    return deduplicate_plays(plays, aggregates).join(
        existing_keys, PLAY_KEY, "left_anti"
    )


def load_plays(
    txn: Draft,
    plays: DataFrame,
    aggregates: Sequence[Column] = (),
    enrich: bool = False,
    above_mark: bool = False,
) -> DataFrame:
    """Append new plays to the fact table and return their keys and aggregates.

    Missing artists, tracks and hours are inserted, so every foreign key resolves. Existing
    dimension rows change only with ``enrich``, which fills blank mbids and albums. ``above_mark``
    skips the fact table comparison for plays known to be above the watermark. Quarantined plays
    are excluded, and artist aliases resolve to the canonical artist.
    """
    plays = resolve_artist_aliases(txn, drop_quarantined(txn, plays))

    def assign_new_play_ids() -> DataFrame:
        if above_mark:
            new_plays = deduplicate_plays(plays, aggregates)
        else:
            new_plays = find_new_plays(txn, plays, aggregates)
        return materialize(with_new_ids(txn, new_plays, "play_id", PLAY_KEY))

    merges, hours, inserted = concurrently(
        txn.spark,
        lambda: merge_name_dimensions(
            txn, plays, update=(ARTISTS, TRACKS) if enrich else ()
        ),
        lambda: insert_hours(txn, plays),
        assign_new_play_ids,
    )
    facts = with_time_id(merges.tracks.resolve(inserted, spread="play_id"), hours)
    concurrently(
        txn.spark,
        lambda: merges.save(txn),
        lambda: txn.append(FACT_PLAY, facts),
        lambda: increment_monthly_counts(txn, inserted),
    )
    return inserted.drop("play_id")
