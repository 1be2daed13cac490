"""Logistic regression models as column expressions, and ROC AUC evaluation."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, percentile_approx

# Scores are rounded to this many decimals to bound the rows per ROC curve regardless of input size.
CURVE_DECIMALS = 4
# The fraction of known positives that may score like negatives.
POSITIVE_OUTLIER_FRACTION = 0.02
# The lasso penalty, in standard errors of a feature's covariance with the label.
STANDARD_ERRORS = 3


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with one weight per feature column and an intercept."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def probability(self) -> Column:
        """Return the probability as an expression, so scoring needs no vectors or extra stage."""
        terms = "".join(
            f" + {weight!r}D * {name}" for name, weight in self.weights.items()
        )
        return expr(f"1 / (1 + exp(-({self.intercept!r}D{terms})))")


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label_col: str, penalty: float = 0.001
) -> LogisticModel | None:
    """Fit a ridge logistic regression on the boolean ``label_col``.

    Returns None unless both classes are present.
    """
    if not examples.selectExpr(
        f"bool_or({label_col}) AND bool_or(NOT {label_col})"
    ).first()[0]:
        return None
    vectors = examples.select(
        array_to_vector(array(*features)).alias("features"),
        expr(f"double({label_col}) AS label"),
    )
    model = LogisticRegression(regParam=penalty).fit(vectors)
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    return LogisticModel(weights, model.intercept)


def fit_sparse_logistic(
    examples: DataFrame, features: Sequence[str], label_col: str
) -> LogisticModel:
    """Fit a lasso logistic regression, leaving the first feature almost unpenalised.

    Other weights stay at 0 until their significance exceeds ``STANDARD_ERRORS``, which prevents
    overfitting on small samples. If either class is missing, the model predicts the smoothed
    positive rate.
    """
    stddev_exprs = (f"coalesce(nullif(stddev_pop({name}), 0), 1)" for name in features)
    summary = examples.selectExpr("count(*)", f"count_if({label_col})", *stddev_exprs)
    num_rows, num_positives, *scales = summary.first()
    if num_positives in (0, num_rows):
        return LogisticModel(
            {}, math.log((num_positives + 1) / (num_rows - num_positives + 1))
        )
    scales[0] /= 1000
    scaled = array(*(col(name) / scale for name, scale in zip(features, scales)))
    vectors = examples.select(
        array_to_vector(scaled).alias("features"), expr(f"double({label_col}) AS label")
    )
    positive_rate = num_positives / num_rows
    penalty = STANDARD_ERRORS * math.sqrt(
        positive_rate * (1 - positive_rate) / num_rows
    )
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1, standardization=False, tol=1e-9
    )
    model = lasso.fit(vectors)
    weights = model.coefficients.toArray() / scales
    return LogisticModel(dict(zip(features, weights.tolist())), model.intercept)


def fit_positive_unlabelled(
    examples: DataFrame, features: Sequence[str], positive_col: str
) -> LogisticModel | None:
    """Fit a positive-unlabelled (PU) model, where ``positive_col`` flags the known positives.

    Follows the two-step method of Liu et al., "Partially Supervised Classification of Text
    Documents" (2002). The initial model treats all unlabelled rows as negatives. The second is
    trained without the unlabelled rows that scored like known positives.
    """
    initial_model = fit_logistic(examples, features, positive_col)
    if initial_model is None:
        return None
    threshold_expr = percentile_approx(
        initial_model.probability(), POSITIVE_OUTLIER_FRACTION
    )
    threshold = examples.where(positive_col).agg(threshold_expr).first()[0]
    reliable_rows = examples.where(
        col(positive_col) | (initial_model.probability() < threshold)
    )
    return fit_logistic(reliable_rows, features, positive_col) or initial_model


def compute_roc_auc(
    rows: DataFrame,
    score_cols: Sequence[str],
    label_col: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ROC AUC per group, with one output column for each score column.

    AUC is the probability that a positive row scores higher than a negative one, with ties counting
    as half. It is null for groups missing either class.
    """
    curve_keys = [*group_by, "curve"]
    rounded = (
        f"round(double({name}), {CURVE_DECIMALS}) AS {name}" for name in score_cols
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*curve_keys).orderBy("value")
    )
    pair_count = "double(sum(positives)) * sum(negatives)"
    return (
        rows.selectExpr(*group_by, label_col, *rounded)
        .unpivot([*group_by, label_col], list(score_cols), "curve", "value")
        .groupBy(*curve_keys, "value")
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
        .withColumn("beaten", cumulative_negatives - expr("negatives / 2"))
        .groupBy(*curve_keys)
        .agg(expr(f"try_divide(sum(positives * beaten), {pair_count}) AS area"))
        .groupBy(*group_by)
        .agg(
            *(
                expr(f"max(if(curve = '{name}', area, NULL)) AS {name}")
                for name in score_cols
            )
        )
    )
