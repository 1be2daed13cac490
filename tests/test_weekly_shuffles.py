"""Tests that the weekly load minimizes shuffles of top-list slots and existing dimension rows."""

from playledger.plans.cleaning.platform import clean_top_pages, union_top_entries
from playledger.plans.loading.dimensions import ARTISTS, merge_dimension
from playledger.plans.loading.mentions import top_mentions
from playledger.plans.loading.weekly import find_new_slots
from playledger.sources.schemas import DIM_ARTIST
from playledger.sources.store import Draft
from tests.support.builders import RUN_AT, artist_entry, top_page
from tests.support.results import rows
from tests.support.shuffles import recorded_shuffles, collect_shuffle_row_counts


def cleaned(spark, location: str) -> Draft:
    txn = Draft(spark, location)
    clean_top_pages(location, txn)
    return txn


def test_incoming_slots_are_shuffled_once(strained_spark, place):
    page = top_page([artist_entry(f"Ana {i}") for i in range(200)])
    existing_slot = (1, 1, RUN_AT.date(), "short_term", "artist", 1)
    txn = cleaned(strained_spark, place(top_pages=[page], fact_top=[existing_slot]))
    new_slots_df = find_new_slots(txn, union_top_entries(txn))
    assert collect_shuffle_row_counts(new_slots_df).count(200) == 1
    assert rows(new_slots_df, "list_pos") == [(position,) for position in range(2, 201)]


def test_new_platform_id_does_not_shuffle_dimension(strained_spark, place):
    page = top_page([artist_entry("ANA 7", "seven"), artist_entry("Bo", "new")])
    artists = [(artist_id, f"Ana {artist_id}") for artist_id in range(1000)]
    txn = cleaned(strained_spark, place(top_pages=[page], dim_artist=artists))
    with recorded_shuffles(strained_spark) as shuffle_sizes:
        merge_dimension(txn, ARTISTS, top_mentions(union_top_entries(txn))).save(txn)
    artists_df = txn.read(DIM_ARTIST)
    assert max(shuffle_sizes) < 100 and artists_df.count() == 1001
    with_platform_id_df = artists_df.select(
        "artist_name", "platform_artist_id"
    ).dropna()
    assert rows(with_platform_id_df) == [("Ana 7", "seven"), ("Bo", "new")]
