"""Name-based natural keys, and aggregates that select one value per group.

The two sources share no ids, so artists and tracks are keyed by name. Casing differs between the
sources, so names are compared in Unicode lower case. No trimming or other normalisation is applied:
a live version or a spelling in another script counts as a different name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, max_by, min_by, nullif, nvl2

TRACK_KEY = ["artist_key", "track_key"]
PLAY_KEY = ["listener_id", "played_uts", *TRACK_KEY]


def name_key(name: Column | str) -> Column:
    """Return the case-insensitive join key for a name."""
    return lower(name)


def name_key_columns() -> dict[str, Column]:
    """Derive ``artist_key`` and ``track_key`` from ``artist_name`` and ``track_name``."""
    return {"artist_key": name_key("artist_name"), "track_key": name_key("track_name")}


def filled(text: Column | str) -> Column:
    """Convert empty strings to null. The history service sends '' for "unknown"."""
    return nullif(text, lit(""))


def first_non_null(value: Column | str, order_by: Column | str) -> Column:
    """Return the first non-null value in a group, ordered by ``order_by``."""
    return min_by(value, nvl2(value, order_by, lit(None)))


def last_non_null(value: Column | str, order_by: Column | str) -> Column:
    """Return the last non-null value in a group, ordered by ``order_by``."""
    return max_by(value, nvl2(value, order_by, lit(None)))


def first_non_empty(text: Column | str, order_by: Column | str) -> Column:
    """Return the first non-null, non-empty string in a group, ordered by ``order_by``."""
    return first_non_null(filled(text), order_by)
