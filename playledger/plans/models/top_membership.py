"""Predict membership of the platform's short-term top artist list from play history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, expr, lead, row_number

from playledger.functions.utc import utc_date
from playledger.operators.classification import compute_roc_auc, fit_sparse_logistic
from playledger.operators.joins import flag_matching, lookup
from playledger.plans.analytics.comparisons import SHORT_TERM_ARTISTS
from playledger.plans.runs import RunReport, job
from playledger.plans.star import count_plays, read_resolved_plays
from playledger.sources.schemas import FACT_TOP
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables

_LIST_KEY = ["listener_id", "snapshot_date"]
_LISTENER_ARTIST_KEY = ["listener_id", "artist_id"]
_COUNTS = ["recent_plays", "half_year_plays", "all_plays"]

_FEATURES = {
    "log_recent": "log1p(recent_plays)",
    "is_recent": "double(recent_plays > 0)",
    "log_half_year": "log1p(half_year_plays)",
    "log_all": "log1p(all_plays)",
    "log_idle_days": "log(idle_days)",
    "log_rivals": "log1p(recent_artists)",
}


def _compute_count_deltas(daily_counts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute artist play count deltas per ``turn``, the listener's zero-based snapshot index.

    A day's plays are added to all counts at the next snapshot, and subtracted from a rolling count
    at the first snapshot whose window excludes them. A listener has at most one snapshot per day,
    so the dates are safe to collect into a single row.
    """

    def first_snapshot_after(days: int) -> str:
        return f"size(filter(dates, collected -> datediff(collected, day) <= {days}))"

    deltas_sql = f"""
        stack(3, {first_snapshot_after(0)}, plays, plays, plays, day,
                 {first_snapshot_after(28)}, -plays, 0L, 0L, NULL,
                 {first_snapshot_after(182)}, 0L, -plays, 0L, NULL)
        AS (turn, {", ".join(_COUNTS)}, last_day)
    """
    dates = snapshots.groupBy("listener_id").agg(
        collect_list("snapshot_date").alias("dates")
    )
    return (
        lookup(daily_counts, dates, "listener_id")
        .selectExpr(*_LISTENER_ARTIST_KEY, "size(dates) AS turns", deltas_sql)
        .where("turn < turns")
        .groupBy(*_LISTENER_ARTIST_KEY, "turns", "turn")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNTS),
            F.max("last_day").alias("last_day"),
        )
    )


def build_artist_histories(tables: Tables, slots: DataFrame) -> DataFrame:
    """Build one row per snapshot and previously played artist, counting only plays before its date.

    Plays are pre-aggregated by day, and the counts at each snapshot are running sums of the deltas.
    """
    snapshot_window = Window.partitionBy("listener_id").orderBy("snapshot_date")
    snapshots = materialize(
        slots.select(*_LIST_KEY)
        .distinct()
        .withColumn("turn", row_number().over(snapshot_window) - 1)
        .withColumn("is_test", lead("snapshot_date").over(snapshot_window).isNull())
    )
    daily_counts = count_plays(
        read_resolved_plays(tables, of_listeners=snapshots),
        *_LISTENER_ARTIST_KEY,
        utc_date().alias("day"),
    )
    running_window = Window.partitionBy(*_LISTENER_ARTIST_KEY).orderBy("turn")
    next_change = coalesce(lead("turn").over(running_window), "turns")
    return (
        _compute_count_deltas(daily_counts, snapshots)
        .withColumns({name: F.sum(name).over(running_window) for name in _COUNTS})
        .withColumns(
            {
                "last_day": F.max("last_day").over(running_window),
                "next_change": next_change,
            }
        )
        .withColumn("turn", expr("explode(sequence(turn, next_change - 1))"))
        .transform(lookup, snapshots, ["listener_id", "turn"])
        .selectExpr(
            *_LIST_KEY,
            "is_test",
            "artist_id",
            *_COUNTS,
            "datediff(snapshot_date, last_day) idle_days",
        )
    )


def _build_examples(tables: Tables) -> DataFrame:
    """Build features from the artist histories, labelled by whether the artist is in the list."""
    slots = tables.read(FACT_TOP).where(SHORT_TERM_ARTISTS)
    histories = build_artist_histories(tables, slots)
    labelled = materialize(
        flag_matching(histories, slots, [*_LIST_KEY, "artist_id"], "listed")
    )
    recent_artist_counts = labelled.groupBy(*_LIST_KEY).agg(
        expr("count_if(recent_plays > 0) AS recent_artists")
    )
    features = (f"{formula} AS {name}" for name, formula in _FEATURES.items())
    return lookup(labelled, materialize(recent_artist_counts), _LIST_KEY).selectExpr(
        "*", *features
    )


@job
def run_membership_model(spark: SparkSession, warehouse: str) -> RunReport:
    """Train on all but each listener's latest snapshot, then score the artists for that snapshot.

    The metrics give the model weights and the held-out ROC AUC for ``score`` and for the baseline,
    the 28-day play count. ``trained`` is false if either class is missing from the training
    snapshots, in which case the score is constant.
    """
    examples = _build_examples(Tables(spark, warehouse))
    model = fit_sparse_logistic(
        examples.where("NOT is_test"), list(_FEATURES), "listed"
    )
    scored = examples.where("is_test").select(
        "listener_id",
        "artist_id",
        "recent_plays",
        "listed",
        model.probability().alias("score"),
    )
    aucs = compute_roc_auc(scored, ["score", "recent_plays"], "listed").first()
    metrics = {"model_auc": aucs.score, "baseline_auc": aucs.recent_plays}
    metrics |= {"weights": model.weights, "trained": bool(model.weights)}
    return RunReport.of_reading(scored, figures=metrics)


def top_membership_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict each played artist's probability of being in the listener's latest short-term list."""
    return run_membership_model(spark, location).rows
