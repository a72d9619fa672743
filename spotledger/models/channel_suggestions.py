"""Predict missing installment channels that the rule-based backfill cannot resolve."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spotledger.functions.expressions import exprs, literal
from spotledger.operators.dedup import deduplicate_by_rank, prefer_smallest
from spotledger.operators.skew import salted_join
from spotledger.plans.opening import create_trial_run
from spotledger.plans.report import RunReport
from spotledger.sources.inputs import DataDir
from spotledger.storage.scratch import staged

DEFAULT_TEST_FROM = date(2024, 10, 1)

# Naive Bayes assumes conditional independence, so these features are chosen to avoid redundancy.
_FEATURES = {
    "location": "displaylocation_id",
    "seller": "coalesce(user_id, responsible_id)",
    "client": "organization_id",
}

# Shrinkage of each channel's feature frequencies towards the frequencies across all channels.
_SMOOTHING = 0.3


def build_examples(dues: DataFrame, deals: DataFrame, test_from: date) -> DataFrame:
    """Return each due with its features and its ``split``: ``train``, ``test`` or ``fill``."""
    enriched_dues = salted_join(
        dues.select(
            "dues_id",
            "main_id",
            "channel_id",
            "user_id",
            "displaylocation_id",
            "duedate",
        ),
        deals.select("main_id", "responsible_id", "organization_id"),
        ["main_id"],
        "left",
        spread_by="dues_id",
    )
    return enriched_dues.selectExpr(
        "dues_id",
        "channel_id",
        "user_id",
        f"CASE WHEN channel_id IS NULL THEN 'fill' WHEN duedate < {literal(test_from)} THEN 'train'"
        " ELSE 'test' END AS split",
        *(
            f"coalesce(string({expr}), '') AS {name}"
            for name, expr in _FEATURES.items()
        ),
    )


def suggest_channels(
    dues: DataFrame,
    deals: DataFrame,
    report: RunReport,
    test_from: date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Train on labeled dues before ``test_from`` and predict a channel for all other dues.

    Reports accuracy on the later labeled dues against a baseline that predicts each seller's most
    frequent channel. ``confidence`` is useful for ranking suggestions but, as is typical of naive
    Bayes, it overestimates the accuracy.
    """
    examples = staged(build_examples(dues, deals, test_from))
    train_df = examples.filter("split = 'train'")
    inference_df = examples.filter("split != 'train'")
    channel_counts = staged(
        train_df.groupBy("channel_id").agg(F.expr("count(*) AS channel_dues"))
    )
    top_channel = deduplicate_by_rank(
        channel_counts,
        [],
        ["channel_dues", prefer_smallest("channel_id")],
        totals=["sum(channel_dues) AS dues"],
    ).first()
    if not top_channel.dues:
        return inference_df.selectExpr(
            "dues_id",
            "split",
            "bigint(NULL) AS predicted_channel_id",
            "double(NULL) AS confidence",
        )
    predictions = _predict(
        inference_df.select(*_FEATURES).distinct(),
        _compute_lifts(train_df, channel_counts),
        top_channel,
    )
    scored = salted_join(
        inference_df, staged(predictions), list(_FEATURES), "inner", spread_by="dues_id"
    )
    accuracies = _compute_accuracies(
        train_df, scored.filter("split = 'test'"), top_channel.channel_id
    )
    report.operation("suggest_channels", "quality on the test dues", accuracies)
    return scored.select("dues_id", "split", "predicted_channel_id", "confidence")


def dues_channel_prediction(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict a channel, with a confidence score, for unlabeled and recent installments."""
    run = create_trial_run(spark, data_dir)
    dues = run.inputs.read("stored_dues")
    deals = run.inputs.read("stored_deals")
    suggestions = suggest_channels(dues, deals, run.report)
    run.report.save(run.report_folder)
    return suggestions


def _explode_features(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", f"posexplode(array({', '.join(_FEATURES)})) AS (feature, value)"
    )


def _compute_lifts(train_df: DataFrame, channel_counts: DataFrame) -> DataFrame:
    """Fit the model, returning one row per observed combination of feature value and channel.

    ``lift`` multiplied by the number of training dues is P(channel | value) / P(channel).
    """
    counts = staged(
        _explode_features(train_df).groupBy("feature", "value", "channel_id").count()
    )
    value_counts = counts.groupBy("feature", "value").agg(
        F.expr("sum(count) AS value_dues")
    )
    with_value_counts = salted_join(
        counts, value_counts, ["feature", "value"], "inner", spread_by="channel_id"
    )
    with_marginals = salted_join(
        with_value_counts, channel_counts, ["channel_id"], "inner", spread_by="value"
    )
    return with_marginals.selectExpr("*", "count / value_dues / channel_dues AS lift")


def _predict(features: DataFrame, lifts: DataFrame, top_channel: Row) -> DataFrame:
    """Predict the most likely channel for each feature combination using naive Bayes.

    Channels never observed with any of the feature values keep their prior weight, so only the most
    frequent can be predicted. The rest are not materialized; the confidence uses their total prior.
    """
    lift_scale = f"{(1 - _SMOOTHING) / _SMOOTHING * top_channel.dues}D"
    evidence = salted_join(
        _explode_features(features),
        lifts,
        ["feature", "value"],
        "inner",
        spread_by=", ".join(_FEATURES),
    ).selectExpr(
        *_FEATURES,
        "channel_id",
        "channel_dues",
        f"log1p({lift_scale} * lift) AS evidence",
    )
    fallback = features.selectExpr(
        "*", f"{top_channel.channel_id}L", f"{top_channel.channel_dues}L", "0D"
    )
    weights = (
        evidence.union(fallback)
        .groupBy(*_FEATURES, "channel_id", "channel_dues")
        .agg(
            *exprs(
                "channel_dues * exp(sum(CAST(evidence AS DECIMAL(12, 9)))) AS weight"
            )
        )
    )
    total_expr = f"{top_channel.dues} + sum(weight - channel_dues) AS total"
    best = deduplicate_by_rank(
        weights,
        list(_FEATURES),
        ["weight", prefer_smallest("channel_id")],
        totals=[total_expr],
    )
    return best.selectExpr(
        *_FEATURES,
        "channel_id AS predicted_channel_id",
        "least(weight / total, 1) AS confidence",
    )


def _compute_accuracies(
    train_df: DataFrame, test_df: DataFrame, top_channel_id: int
) -> dict[str, float | None]:
    seller_counts = train_df.groupBy("user_id", "channel_id").count()
    baseline = deduplicate_by_rank(
        seller_counts,
        ["user_id"],
        ["count", prefer_smallest("channel_id")],
        ["channel_id"],
    )
    with_baseline = salted_join(
        test_df,
        baseline.withColumnRenamed("channel_id", "usual_channel"),
        ["user_id"],
        "left",
        spread_by="dues_id",
        null_safe=True,
    )
    return (
        with_baseline.selectExpr(
            "avg(int(channel_id = predicted_channel_id)) AS model_accuracy",
            f"avg(int(channel_id = coalesce(usual_channel, {top_channel_id}))) AS baseline_accuracy",
        )
        .first()
        .asDict()
    )
