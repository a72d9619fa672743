"""Test the models on held-out data, against simple baselines, and on degenerate inputs."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from spotledger import models
from spotledger.models.channel_suggestions import suggest_channels
from spotledger.models.forecast import forecast_billing
from spotledger.models.win_scores import win_scores
from spotledger.plans.report import RunReport
from spotledger.sources.inputs import Inputs
from tests.awkward import write_fuzzed_copy
from tests.builders import figures, create_df, collect_sorted_tuples
from tests.comparison import run_reference_sql

BILLING_SCHEMA = "month DATE, channel_id BIGINT, billed DECIMAL(28, 2)"
OCTOBER = date(2024, 10, 1)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "awkward"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "awkward":
        return str(
            write_fuzzed_copy(data_root / "sf0.01", tmp_path_factory.mktemp("awkward"))
        )
    return str(data_root / request.param)


def table(sql, input_dir):
    return run_reference_sql(sql, input_dir).to_pandas()


def compute_roc_auc(labels, scores):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_win_score_auc_meets_deal_type_win_rate_baseline(spark, folder):
    report = RunReport()
    scores = win_scores(Inputs(spark, folder).read("stored_deals"), report).toPandas()
    deals = table(
        """SELECT main_id, coalesce(dealtype_id::TEXT, '') AS kind,
                  CASE WHEN iswon THEN 1 WHEN islost THEN 0 END AS outcome,
                  CASE WHEN outcome IS NULL OR criacao_data IS NULL THEN 'score'
                       WHEN criacao_data < '2024-07-01' THEN 'train' ELSE 'test' END AS part
           FROM stored_deals""",
        folder,
    ).merge(scores, on="main_id", how="outer", validate="1:1")
    assert (deals.part == deals.split).all()
    assert deals.win_probability.between(0, 1).all()

    train = deals[deals.part == "train"]
    test = deals[deals.part == "test"]
    baseline_scores = test.kind.map(train.groupby("kind").outcome.mean()).fillna(
        train.outcome.mean()
    )
    metrics = {
        "model_auc": compute_roc_auc(test.outcome == 1, test.win_probability),
        "baseline_auc": compute_roc_auc(test.outcome == 1, baseline_scores),
    }
    assert metrics["model_auc"] >= metrics["baseline_auc"]
    assert figures(report, "win_scores") == [pytest.approx(metrics, abs=1e-3)]


def test_channel_suggestion_accuracy_meets_per_seller_mode_baseline(spark, folder):
    report = RunReport()
    read_source = Inputs(spark, folder).read
    suggestions = suggest_channels(
        read_source("stored_dues"), read_source("stored_deals"), report
    ).toPandas()
    dues = table(
        """SELECT dues_id, coalesce(user_id::TEXT, '') AS seller, channel_id,
                  (duedate < '2024-10-01') IS TRUE AS is_training
           FROM stored_dues WHERE channel_id IS NOT NULL""",
        folder,
    )
    train = dues[dues.is_training]
    test = dues[~dues.is_training].merge(suggestions, on="dues_id")
    assert len(suggestions) + len(train) == read_source("stored_dues").count()
    assert (suggestions.split == "test").sum() == len(test) == len(dues) - len(train)
    assert suggestions.predicted_channel_id.isin(train.channel_id).all()
    assert suggestions.confidence.between(0, 1).all()

    mode_by_seller = (
        train.groupby("seller")
        .channel_id.agg(lambda channels: channels.mode().min())
        .to_dict()
    )
    baseline_predictions = [
        mode_by_seller.get(seller, train.channel_id.mode().min())
        for seller in test.seller
    ]
    metrics = {
        "model_accuracy": (test.predicted_channel_id == test.channel_id).mean(),
        "baseline_accuracy": (test.channel_id == baseline_predictions).mean(),
    }
    assert metrics["model_accuracy"] >= metrics["baseline_accuracy"]
    assert figures(report, "suggest_channels") == [pytest.approx(metrics)]


def test_segments_are_compact_and_ordered_by_spending(spark, folder):
    segments = (
        models.client_segments(spark, folder).toPandas().sort_values("organization_id")
    )
    profiles = table(
        """SELECT organization_id,
                  max(max(criacao_data)) OVER () - max(criacao_data) AS recency_days,
                  count(*) AS won_deals, coalesce(sum(netvalue), 0) AS netvalue
           FROM stored_deals
           WHERE iswon AND organization_id IS NOT NULL AND criacao_data IS NOT NULL
           GROUP BY organization_id ORDER BY organization_id""",
        folder,
    )
    assert segments[profiles.columns].values.tolist() == profiles.values.tolist()

    features = np.log1p(segments[profiles.columns[1:]].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments.segment).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), segments.segment]
    assert list(centroids.sort_values("netvalue").index) == [0, 1, 2, 3]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.5 * (features.values**2).sum()


def test_forecast_error_is_within_tolerance_of_trailing_mean_baseline(spark, folder):
    forecast = models.revenue_forecast(spark, folder).toPandas()
    reference = table(
        """SELECT channel_id, forecast_month,
                  coalesce(sum(netvalue) FILTER (month = forecast_month), 0) AS billed,
                  coalesce(sum(netvalue) FILTER (month BETWEEN '2023-10-01' AND '2024-09-01'), 0)
                      / 12 AS mean
           FROM (SELECT channel_id, u.netvalue, date_trunc('month', duedate) AS month,
                        make_date(2024, unnest([10, 11, 12]), 1) AS forecast_month
                 FROM stored_dues u JOIN stored_deals USING (main_id)
                 WHERE iswon AND channel_id IS NOT NULL)
           GROUP BY ALL HAVING min(month) < '2024-10-01'""",
        folder,
    )
    joined = pd.merge(forecast, reference, how="outer", validate="1:1")
    assert (joined.actual == joined.billed).all()
    assert joined.baseline.tolist() == pytest.approx(joined["mean"].tolist())
    assert joined.forecast.between(0, 1e30).all()
    actual = joined.actual.astype(float)
    excess_error = (joined.forecast - actual).abs().sum() - (
        joined.baseline - actual
    ).abs().sum()
    assert excess_error <= 0.1 * actual.abs().sum()


def test_forecast_fits_trend_without_leaking_future_data(spark):
    history = [
        (date(2020 + step // 12, step % 12 + 1, 1), 1, 100 + 10 * step)
        for step in range(57)
    ]
    holdout = [(OCTOBER, 1, 99_999), (OCTOBER, 2, 5)]
    forecast_df = forecast_billing(
        create_df(spark, BILLING_SCHEMA, history + holdout), OCTOBER
    )
    assert collect_sorted_tuples(
        forecast_df, "month(forecast_month)", "channel_id", "actual", "forecast"
    ) == [
        (10, 1, 99_999, pytest.approx(670)),
        (11, 1, 0, pytest.approx(680)),
        (12, 1, 0, pytest.approx(690)),
    ]


def test_held_out_labels_do_not_affect_predictions(spark, make_inputs):
    def get_predictions(seed):
        days = [date(2024, 1, 1)] * 40 + [date(2025, 1, 1)] * 20
        labels = [i % 3 for i in range(40)] + random.Random(seed).choices(
            range(9), k=20
        )
        rows = list(enumerate(zip(days, labels)))
        input_dir = make_inputs(
            stored_deals=[
                {
                    "dealtype_id": i % 3,
                    "criacao_data": day,
                    "iswon": label == 0,
                    "islost": True,
                }
                for i, (day, label) in rows
            ],
            stored_dues=[
                {"displaylocation_id": i % 3, "duedate": day, "channel_id": label}
                for i, (day, label) in rows
            ],
        )
        scores_df = models.deal_win_scores(spark, input_dir).drop("won")
        return collect_sorted_tuples(scores_df), collect_sorted_tuples(
            models.dues_channel_prediction(spark, input_dir)
        )

    assert get_predictions(1) == get_predictions(2)


def test_models_handle_degenerate_training_data(spark, make_inputs):
    won_deal = {"iswon": True, "criacao_data": date(2024, 1, 1)}
    input_dir = make_inputs(
        stored_deals=[
            {**won_deal, "organization_id": 1},
            {**won_deal, "organization_id": 2},
            {},
        ],
        stored_dues=[{"main_id": 1}],
    )
    assert (
        collect_sorted_tuples(
            models.deal_win_scores(spark, input_dir), "win_probability"
        )
        == [(0.75,)] * 3
    )
    assert collect_sorted_tuples(models.dues_channel_prediction(spark, input_dir)) == [
        (1, "fill", None, None)
    ]
    assert collect_sorted_tuples(
        models.client_segments(spark, input_dir), "segment"
    ) == [(0,), (0,)]
    assert models.revenue_forecast(spark, input_dir).isEmpty()


def test_models_handle_single_channel_and_fewer_clients_than_segments(
    spark, make_inputs
):
    won_deal = {"iswon": True, "criacao_data": date(2024, 1, 1)}
    input_dir = make_inputs(
        stored_deals=[
            {**won_deal, "organization_id": amount, "netvalue": amount}
            for amount in (1, 900)
        ],
        stored_dues=[{"channel_id": 5, "duedate": date(2024, 1, 1)}, {}],
    )
    assert collect_sorted_tuples(models.dues_channel_prediction(spark, input_dir)) == [
        (2, "fill", 5, 1.0)
    ]
    segments_df = models.client_segments(spark, input_dir)
    assert collect_sorted_tuples(segments_df, "organization_id", "segment") == [
        (1, 0),
        (900, 1),
    ]


def test_channel_prediction_handles_high_cardinality_labels(spark, make_inputs):
    labeled_dues = [
        {
            "channel_id": channel,
            "displaylocation_id": -channel,
            "duedate": date(2024, 1, 1),
        }
        for channel in range(1, 1002)
    ]
    unlabeled_dues = [
        {"dues_id": 2000 + n, "displaylocation_id": -n} for n in (1, 1001, 5000)
    ]
    predictions_df = models.dues_channel_prediction(
        spark, make_inputs(stored_dues=labeled_dues + unlabeled_dues)
    )
    assert collect_sorted_tuples(
        predictions_df, "predicted_channel_id", "confidence > 0.5"
    ) == [
        (1, False),
        (1, True),
        (1001, True),
    ]


@pytest.mark.parametrize("positions", [4, 49, 51])
def test_all_segments_are_populated_for_varying_distinct_point_counts(
    spark, make_inputs, positions
):
    won_deal = {"iswon": True, "criacao_data": date(2024, 1, 1)}
    deals = [
        {"organization_id": client_id, "netvalue": client_id % positions, **won_deal}
        for client_id in range(150)
    ]
    segments_df = models.client_segments(spark, make_inputs(stored_deals=deals))
    segments_by_value = [
        segment
        for _, segment in collect_sorted_tuples(
            segments_df.select("netvalue", "segment").distinct()
        )
    ]
    assert len(segments_by_value) == positions
    assert segments_by_value == sorted(segments_by_value) and set(
        segments_by_value
    ) == {0, 1, 2, 3}
