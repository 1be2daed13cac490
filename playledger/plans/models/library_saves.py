"""Predict which played tracks get saved, in order to rank those played but never saved."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, get

from playledger.functions.utc import SECONDS_PER_DAY
from playledger.operators.classification import (
    LogisticModel,
    compute_roc_auc,
    fit_sparse_logistic,
)
from playledger.operators.joins import flag_matching, lookup
from playledger.operators.ranking import rank_by_count
from playledger.plans.runs import RunReport, job
from playledger.plans.star import (
    filter_plays_by_listeners,
    read_saved_library_rows,
    with_track_plays,
)
from playledger.session import concurrently
from playledger.sources.schemas import DIM_TRACK, FACT_PLAY
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables

NUM_FOLDS = 2

# To avoid label leakage, no feature uses the library or the platform ids set by library loads.
_FEATURES = {
    "log_plays": "log1p(plays)",
    "log_span_days": f"log1p((last_uts - first_uts) / {SECONDS_PER_DAY})",
    "log_artist_plays": "log1p(artist_plays - plays)",
    "log_others_plays": "log1p(track_plays - plays)",
    "log_listener_plays": "log(listener_plays)",
}


def _build_examples(tables: Tables) -> DataFrame:
    """Build one example per listener with a library and stored track they have played.

    Listeners are assigned a ``fold`` round-robin by play count to keep the folds balanced.
    """
    listener_track_key = ["listener_id", "track_id"]
    listener_artist_key = ["listener_id", "artist_id"]
    saved = read_saved_library_rows(tables)
    counts = (
        filter_plays_by_listeners(tables.read(FACT_PLAY), saved)
        .groupBy(*listener_track_key)
        .agg(
            expr("count(*) AS plays"),
            expr("min(played_uts) AS first_uts"),
            expr("max(played_uts) AS last_uts"),
        )
    )
    tracks = with_track_plays(tables.read(DIM_TRACK), tables).selectExpr(
        "track_id", "artist_id", "plays AS track_plays"
    )
    labelled = materialize(
        lookup(
            flag_matching(counts, saved, listener_track_key, "saved"),
            tracks,
            "track_id",
        )
    )
    artist_totals = labelled.groupBy(*listener_artist_key).agg(
        F.sum("plays").alias("artist_plays")
    )
    listener_totals = labelled.groupBy("listener_id").agg(
        F.sum("plays").alias("listener_plays")
    )
    folds = rank_by_count(
        listener_totals, [], "listener_plays", "listener_id"
    ).selectExpr("listener_id", "listener_plays", f"int(rank % {NUM_FOLDS}) AS fold")
    features = (f"{formula} AS {name}" for name, formula in _FEATURES.items())
    joined = lookup(
        lookup(labelled, artist_totals, listener_artist_key), folds, "listener_id"
    )
    return materialize(
        joined.selectExpr(*listener_track_key, "plays", "saved", "fold", *features)
    )


def _fit_excluding_fold(examples: DataFrame, fold: int) -> LogisticModel:
    return fit_sparse_logistic(
        examples.where(f"fold != {fold}"), list(_FEATURES), "saved"
    )


@job
def run_save_model(spark: SparkSession, warehouse: str) -> RunReport:
    """Score each listener's tracks with a model trained on the other folds.

    A listener's own library never affects their scores, which are 0.5 if there are no other
    listeners. The metrics give the out-of-fold ROC AUC, averaged over listeners, for ``score`` and
    the play count baseline. ``trained`` is false if any fold fell back to a constant model.
    """
    examples = _build_examples(Tables(spark, warehouse))
    models = concurrently(
        spark,
        *(partial(_fit_excluding_fold, examples, fold) for fold in range(NUM_FOLDS)),
    )
    score = get(array(*(model.probability() for model in models)), "fold")
    scored = examples.select(
        "listener_id", "track_id", "plays", "saved", score.alias("score")
    )
    aucs = compute_roc_auc(
        scored, ["score", "plays"], "saved", ["listener_id"]
    ).selectExpr("avg(score) AS model_auc", "avg(plays) AS baseline_auc")
    metrics = {**aucs.first().asDict(), "weights": [model.weights for model in models]}
    metrics["trained"] = all(metrics["weights"])
    return RunReport.of_reading(scored, figures=metrics)


def library_save_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict the probability that each played track is in the listener's library."""
    return run_save_model(spark, location).rows
