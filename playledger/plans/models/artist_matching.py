"""Entity resolution for artist names with no shared id, across sources, spellings and scripts.

Names transitively linked by mbids and platform ids are known to be the same artist. The converse
does not hold, because ids can be missing or reissued, so all other pairs are unlabelled. The model
uses only spelling similarity, phonetic similarity and track title overlap, never ids. A name that
is translated rather than transliterated has no such similarity, so pairs with no letter in common
are also scored by a second model that uses only titles.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    expr,
    greatest,
    struct,
    try_divide,
    when,
)

from playledger.functions.sounds import transliterate_name, phonetic_key
from playledger.operators.classification import (
    LogisticModel,
    compute_roc_auc,
    fit_positive_unlabelled,
    fit_logistic,
)
from playledger.operators.components import (
    find_component_roots,
    label_connected_components,
)
from playledger.operators.identifiers import assign_missing_ids
from playledger.operators.joins import lookup
from playledger.operators.sequences import consecutive_pairs, with_order_blocks
from playledger.operators.similar_texts import MAX_EDITS, find_pairs_within_two_edits
from playledger.plans.loading.mentions import top_mentions
from playledger.plans.runs import RunReport, job, log
from playledger.plans.star import read_keyed_artists, read_tracks_with_artists
from playledger.session import concurrently
from playledger.sources.pages import top_rows
from playledger.sources.schemas import TOP_PAGES
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables

# One in this many artists is held out for model evaluation.
HOLDOUT_MODULUS = 5
# Titles shared by at most this many names yield all pairs; other titles yield only adjacent pairs.
RARE_TITLE_MAX_NAMES = 8

_PAIR_KEY = ["left_id", "right_id"]


def _similarity_sql(column: str) -> str:
    max_length = f"greatest(length(left.{column}), length(right.{column}), 1)"
    return f"if(left.{column} = '', 0, 1 - levenshtein(left.{column}, right.{column}) / {max_length})"


_FEATURES = {
    "spelling_likeness": _similarity_sql("plain"),
    "sound_likeness": _similarity_sql("sound"),
    "title_overlap": "shared_titles / (least(left.titles, right.titles) + 1)",
}
_TITLE_FEATURES = {
    "rare_overlap": "rare_titles / (least(left.titles, right.titles) + 1)"
}
_NO_COMMON_LETTER = r"""NOT arrays_overlap(
    regexp_extract_all(left.artist_key, r'\p{L}', 0),
    regexp_extract_all(right.artist_key, r'\p{L}', 0)
)"""
# Used when ids link none or all of the pairs. A match requires about 80% similarity.
_FALLBACK_MODEL = LogisticModel(
    {"spelling_likeness": 10.0, "sound_likeness": 10.0}, -16.0
)


def _read_mentions(raw: Tables, tables: Tables) -> DataFrame:
    """Read the distinct combinations of name, ids and title from the warehouse and top lists."""
    sources = (
        read_keyed_artists(tables).selectExpr(
            "artist_key", "artist_name", "artist_id", "mbid", "platform_artist_id"
        ),
        read_tracks_with_artists(tables).select("artist_key", "track_key"),
        top_mentions(top_rows(raw.read(TOP_PAGES))).select(
            "artist_key", "artist_name", "platform_artist_id", "track_key"
        ),
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sources
    ).distinct()


def _build_name_profiles(mentions: DataFrame) -> DataFrame:
    """Build one row per name with a surrogate id, attributes, transliteration and phonetic key."""
    names = mentions.groupBy("artist_key").agg(
        expr("min(artist_name) AS name"),
        expr("min(artist_id) AS artist_id"),
        expr("count_if(mbid != '') > 0 AS has_mbid"),
        expr("count_if(platform_artist_id != '') > 0 AS has_platform_id"),
        expr("count(DISTINCT nullif(track_key, '')) AS titles"),
    )
    return (
        assign_missing_ids(names, "id", ["artist_key"], above=0)
        .withColumn("plain", transliterate_name("artist_key"))
        .withColumn("sound", phonetic_key("plain"))
    )


def _sorted_neighbourhood_pairs(names: DataFrame, titles: DataFrame) -> DataFrame:
    """Pair names that are adjacent in phonetic key order, both globally and within each title.

    This is the sorted neighbourhood method of Hernández and Stolfo (1995). The number of pairs is
    linear in the group size, so very common titles do not cause a quadratic blowup.
    """
    sort_cols = ["sound", "plain", "id"]
    all_names = names.selectExpr("'' AS track_key", *sort_cols)
    members = (
        lookup(titles, names, "id")
        .select("track_key", *sort_cols)
        .unionByName(all_names)
    )
    blocked = with_order_blocks(members, ["track_key", *sort_cols]).withColumn(
        "name", struct(*sort_cols)
    )
    return consecutive_pairs(blocked, "track_key", ["block"], "name").selectExpr(
        "least(earlier.id, later.id) AS left_id",
        "greatest(earlier.id, later.id) AS right_id",
    )


def _get_title_frequencies(mentions: DataFrame) -> DataFrame:
    """Return each name's titles, with the number of names sharing each title as ``bearers``."""
    titles = mentions.where("track_key != ''").select("id", "track_key").distinct()
    frequencies = titles.groupBy("track_key").agg(count("*").alias("bearers"))
    return lookup(titles, frequencies, "track_key")


def _rare_title_pairs(titles: DataFrame) -> DataFrame:
    """Pair names that share a rare title, regardless of phonetic similarity."""
    rare_titles = titles.where(f"bearers BETWEEN 2 AND {RARE_TITLE_MAX_NAMES}")
    left, right = (
        rare_titles.selectExpr("track_key", f"id AS {id_col}") for id_col in _PAIR_KEY
    )
    return left.join(right, "track_key").where("left_id < right_id").select(*_PAIR_KEY)


def _edit_distance_pairs(names: DataFrame) -> DataFrame:
    """Pair each name with the lowest id of its own transliteration and of each within two edits.

    Forms of up to two characters are all within two edits of each other, so they must match exactly.
    """
    forms = materialize(
        names.groupBy(F.col("plain").alias("text")).agg(F.min("id").alias("id"))
    )
    similar_pairs = find_pairs_within_two_edits(
        forms.where(f"length(text) > {MAX_EDITS}")
    )
    candidates = similar_pairs.selectExpr(
        "stack(2, left_text, right_id, right_text, left_id)"
    ).union(forms)
    return (
        lookup(names, candidates.toDF("plain", "first_id"), "plain")
        .where("id != first_id")
        .selectExpr(
            "least(id, first_id) AS left_id", "greatest(id, first_id) AS right_id"
        )
    )


def _with_pair_features(
    pairs: DataFrame, names: DataFrame, titles: DataFrame
) -> DataFrame:
    """Add both name profiles, the features and the id-based ``linked`` label to each pair."""
    for side in ("left", "right"):
        profiles = names.selectExpr(f"id AS {side}_id", f"struct(*) AS `{side}`")
        pairs = lookup(pairs, profiles, f"{side}_id")
    # Expand the side with fewer titles, then look those titles up for the other side.
    sides = pairs.selectExpr(
        *_PAIR_KEY,
        "if(left.titles <= right.titles, left_id, right_id) AS id",
        "if(left.titles <= right.titles, right_id, left_id) AS other",
    )
    probe_titles = lookup(sides, titles, "id")
    shared = lookup(
        probe_titles,
        titles.selectExpr("id AS other", "track_key"),
        ["other", "track_key"],
    )
    counts = shared.groupBy(*_PAIR_KEY).agg(
        count("*").alias("shared_titles"),
        count_if(F.col("bearers") <= RARE_TITLE_MAX_NAMES).alias("rare_titles"),
    )
    return (
        pairs.join(counts, _PAIR_KEY, "left")
        .fillna({"shared_titles": 0, "rare_titles": 0})
        .selectExpr(
            "*",
            *(
                f"{formula} AS {name}"
                for name, formula in (_FEATURES | _TITLE_FEATURES).items()
            ),
            "left.identity = right.identity AS linked",
        )
    )


def _is_holdout(*identity_cols: str) -> Column:
    return expr(
        " OR ".join(
            f"pmod(xxhash64({col}), {HOLDOUT_MODULUS}) = 0" for col in identity_cols
        )
    )


def _fit_scorer(train_df: DataFrame) -> tuple[Column, dict]:
    """Fit the name and title models and return the pair score column and training metrics."""
    name_model, title_model = concurrently(
        train_df.sparkSession,
        lambda: fit_positive_unlabelled(train_df, list(_FEATURES), "linked"),
        lambda: fit_logistic(train_df, list(_TITLE_FEATURES), "linked"),
    )
    if name_model is None:
        log.warning(
            "ids link none of the candidates, or all; matching by fixed weights"
        )
        return _FALLBACK_MODEL.probability(), {
            "trained": False,
            "weights": _FALLBACK_MODEL.weights,
        }
    cross_script_score = when(expr(_NO_COMMON_LETTER), title_model.probability())
    metrics = {
        "trained": True,
        "weights": name_model.weights,
        "title_weights": title_model.weights,
    }
    return greatest(name_model.probability(), cross_script_score), metrics


def _evaluate_matches(scored: DataFrame, names: DataFrame, threshold: float) -> dict:
    """Compute match quality metrics on the held-out artists.

    ``recall`` covers all of their id-linked name pairs, including non-candidates; a pair counts as
    found if it is matched transitively. Precision is a lower bound, since true matches without an
    id link count as false positives.
    """
    roots = find_component_roots(
        scored.where(f"score >= {threshold}").select(*_PAIR_KEY)
    ).toDF("id", "root")
    holdout_names = names.where(_is_holdout("identity")).join(roots, "id", "left")

    def count_pairs(*group_cols: Column | str) -> Column:
        sizes = holdout_names.groupBy(*group_cols).count()
        return sizes.selectExpr("sum(count * (count - 1) div 2)").scalar()

    linked_count = count_pairs("identity")
    found_count = count_pairs("identity", coalesce("root", "id"))
    holdout_pairs = scored.where(_is_holdout("left.identity", "right.identity"))
    precision = (
        holdout_pairs.where(f"score >= {threshold}")
        .selectExpr("avg(int(linked))")
        .scalar()
    )
    metrics = {
        "linked_pairs": linked_count,
        "recall": try_divide(found_count, linked_count),
        "precision_floor": precision,
        "auc": compute_roc_auc(holdout_pairs, ["score"], "linked").scalar(),
    }
    return scored.sparkSession.range(1).withColumns(metrics).drop("id").first().asDict()


@job
def run_match_model(
    spark: SparkSession, raw: str, warehouse: str, threshold: float = 0.5
) -> RunReport:
    """Train with id-linked pairs as positives and propose matches among the unlinked pairs.

    The report's rows are the pairs that score at least ``threshold``. The artist id is null for
    platform-only names, and ``ids_differ`` is true if both names have an id of the same kind.
    Metrics are computed on held-out artists. ``trained`` is false if ids link none or all of the
    candidates, in which case the fixed fallback weights are used.
    """
    mentions = materialize(_read_mentions(Tables(spark, raw), Tables(spark, warehouse)))
    names = materialize(_build_name_profiles(mentions))
    keyed_mentions = lookup(mentions, names.select("artist_key", "id"), "artist_key")
    external_ids = keyed_mentions.selectExpr(
        "id", "posexplode(array(mbid, platform_artist_id)) AS (kind, value)"
    )
    titles = materialize(_get_title_frequencies(keyed_mentions))
    labelled_names, neighbour_pairs, edit_pairs = concurrently(
        spark,
        lambda: label_connected_components(
            names, "id", external_ids.where("value != ''").distinct(), "identity"
        ),
        lambda: _sorted_neighbourhood_pairs(names, titles),
        lambda: _edit_distance_pairs(names),
    )
    candidates = materialize(
        neighbour_pairs.union(edit_pairs).union(_rare_title_pairs(titles)).distinct()
    )
    pairs = materialize(_with_pair_features(candidates, labelled_names, titles))

    score, training_metrics = _fit_scorer(
        pairs.where(~_is_holdout("left.identity", "right.identity"))
    )
    scored = pairs.withColumn("score", score)
    holdout_metrics = _evaluate_matches(scored, labelled_names, threshold)
    matches = scored.where(f"NOT linked AND score >= {threshold}").selectExpr(
        "left.name AS left_name",
        "right.name AS right_name",
        "left.artist_id AS left_artist_id",
        "right.artist_id AS right_artist_id",
        "spelling_likeness",
        "sound_likeness",
        "shared_titles",
        """left.has_mbid AND right.has_mbid
           OR left.has_platform_id AND right.has_platform_id AS ids_differ""",
        "score",
    )
    return RunReport.of_reading(matches, figures=holdout_metrics | training_metrics)


def artist_match_model(spark: SparkSession, location: str) -> DataFrame:
    """Return name pairs that probably refer to the same artist but are not linked by ids."""
    return run_match_model(spark, location, location).rows
