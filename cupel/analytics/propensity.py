"""Purchase propensity scoring for known users."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.periods import instant
from cupel.scratch import materialize


def predict_purchase_propensity(
    events: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Predict the purchase ``probability`` within ``horizon`` for each user seen before ``cutoff``.

    Trains a logistic regression on a snapshot from one horizon earlier to avoid leaking data from
    the cutoff onward. ``purchased`` holds the actual outcome for evaluation.
    """
    users = materialize(
        events.filter(F.col("user_id").isNotNull() & _is_before(cutoff + horizon))
        .groupBy("user_id")
        .agg(
            _build_features_and_label(cutoff - horizon, horizon).alias("earlier"),
            _build_features_and_label(cutoff, horizon).alias("current"),
        )
        .filter("current.known")
    )
    probability = _fit_probability_expr(users.select("earlier.*").filter("known"))
    return users.select("user_id", "current.*").select(
        "user_id", "past_purchases", "purchased", probability.alias("probability")
    )


def _is_before(cutoff: datetime) -> Column:
    return F.col("event_time") < instant(cutoff)


def _build_features_and_label(as_of: datetime, horizon: timedelta) -> Column:
    """Build a user's point-in-time features and the label for a purchase within ``horizon``.

    Features are log-scaled and rounded to the nearest 0.5, limiting each to a few dozen values.
    """
    is_purchase = F.col("event_type") == "purchase"
    is_past = _is_before(as_of)
    is_recent = is_past & ~_is_before(as_of - horizon)
    past_time = F.when(is_past, F.col("event_time"))
    raw_features = [
        F.count_if(is_past & is_purchase),
        F.count_if(is_recent & is_purchase),
        F.count_if(is_recent),
        F.datediff(instant(as_of), F.max(past_time)),
        F.datediff(instant(as_of), F.min(past_time)),
    ]
    return F.struct(
        (F.count_if(is_past) > 0).alias("known"),
        F.array(*[F.round(2 * F.log1p(feature)) / 2 for feature in raw_features]).alias(
            "features"
        ),
        raw_features[0].alias("past_purchases"),
        (F.count_if(is_purchase & ~is_past & _is_before(as_of + horizon)) > 0).alias(
            "purchased"
        ),
    )


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Fit the model and return it as an expression over ``features``.

    Users with identical features and label are aggregated into one weighted example, which bounds
    the training set size regardless of user count. A fixed row order makes the fit reproducible.
    """
    train_df = (
        examples.groupBy("features", F.col("purchased").cast("double").alias("label"))
        .count()
        .repartition(1)
        .sortWithinPartitions("features", "label")
    )
    train_df = materialize(train_df).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    label_counts = dict(train_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return F.lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))
    model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-5).fit(train_df)
    terms = [
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
