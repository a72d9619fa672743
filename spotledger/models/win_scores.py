"""Predict each deal's win probability with a model trained on won and lost deals."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt

from spotledger.crm.deals import OUTCOME
from spotledger.functions.expressions import exprs, literal
from spotledger.operators.skew import salted_join
from spotledger.plans.opening import create_trial_run
from spotledger.plans.report import RunReport
from spotledger.sources.inputs import DataDir
from spotledger.storage.scratch import staged

DEFAULT_TEST_FROM = date(2024, 7, 1)

# Use only features known while a deal is open; its step and end dates would leak the label.
_CATEGORICAL_FEATURES = "pipeline_id dealtype_id responsible_id organization_id product_id agencies_id".split()
_NUMERIC_FEATURES = ("negotiatedvalue", "activitiesquantity", "productquantity")

# Feature hashing dimension, which keeps the model size independent of the number of clients.
_NUM_FEATURES = 2**15

# L2 regularization shrinks rare ids towards the mean while preserving the effect of frequent ones.
_L2_PENALTY = 12.0

_MAX_ITERATIONS = 20


def with_split(deals: DataFrame, test_from: date) -> DataFrame:
    """Add the label ``won`` and the ``split``: ``train``, ``test`` or ``score``."""
    return deals.selectExpr("*", f"{OUTCOME} AS won").selectExpr(
        "*",
        "CASE WHEN won IS NULL OR criacao_data IS NULL THEN 'score'"
        f" WHEN criacao_data < {literal(test_from)} THEN 'train' ELSE 'test' END AS split",
    )


def with_win_probability(deals: DataFrame) -> DataFrame:
    """Fit a ridge logistic regression on the ``train`` rows, and add ``win_probability`` to all."""
    num_examples, num_wins = (
        deals.filter("split = 'train'").selectExpr("count(*)", "count_if(won)").first()
    )
    if num_wins in (0, num_examples):
        return deals.selectExpr(
            "*", f"{(num_wins + 1) / (num_examples + 2)}D AS win_probability"
        )

    features = {
        f"input_{name}": f"coalesce(CAST({name} AS STRING), 'none')"
        for name in _CATEGORICAL_FEATURES
    }
    features |= {
        f"input_{name}": f"log1p(greatest({name}, 0))" for name in _NUMERIC_FEATURES
    }
    features |= {
        f"lacks_{name}": f"CAST({name} IS NULL AS INT)" for name in _NUMERIC_FEATURES
    }
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_FEATURES
    )
    feature_exprs = [f"{expr} AS {name}" for name, expr in features.items()]
    encoded = hasher.transform(
        deals.selectExpr("*", "double(won) AS label", *feature_exprs)
    )
    estimator = LogisticRegression(
        regParam=_L2_PENALTY / num_examples,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    model = estimator.fit(encoded.filter("split = 'train'"))

    # Send only the coefficients to the executors. The model object references the Spark session,
    # which cannot be serialized once it has observed the metrics of a write.
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol="features", outputCol="terms"
    )
    log_odds = (
        f"aggregate(terms.values, {model.intercept}D, (total, term) -> total + term)"
    )
    return (
        scaler.transform(encoded)
        .withColumn("terms", unwrap_udt("terms"))
        .selectExpr(*deals.columns, f"1 / (1 + exp(-{log_odds})) AS win_probability")
    )


def compute_roc_auc(
    df: DataFrame, label_col: str, *score_cols: str
) -> dict[str, float | None]:
    """Compute the ROC AUC of each score column, or None if either class is absent.

    Scores must be between 0 and 1. They are counted in bins of width 0.0001 to avoid sorting rows.
    """
    stack_args = ", ".join(
        f"'{score_col}', floor({score_col} * 10000)" for score_col in score_cols
    )
    negatives_below = (
        "sum(misses) OVER (PARTITION BY name ORDER BY step) - misses / 2 AS beaten"
    )
    auc_df = (
        df.selectExpr(
            label_col, f"stack({len(score_cols)}, {stack_args}) AS (name, step)"
        )
        .groupBy("name", "step")
        .agg(
            *exprs(
                f"count_if({label_col}) AS hits",
                f"double(count_if(NOT {label_col})) AS misses",
            )
        )
        .selectExpr("*", negatives_below)
        .groupBy("name")
        .agg(*exprs("try_divide(sum(hits * beaten), sum(hits) * sum(misses))"))
    )
    return dict.fromkeys(score_cols) | dict(auc_df.collect())


def evaluate_holdout(scored: DataFrame) -> dict[str, float | None]:
    """Compute the test ROC AUC of the model and of a baseline using each deal type's win rate."""
    train_df = scored.filter("split = 'train'")
    test_df = scored.filter("split = 'test'")
    win_rates = train_df.groupBy("dealtype_id").agg(
        *exprs("avg(int(won)) AS type_rate")
    )
    with_baseline = (
        salted_join(
            test_df,
            win_rates,
            ["dealtype_id"],
            "left",
            spread_by="main_id",
            null_safe=True,
        )
        .withColumn("overall", train_df.selectExpr("avg(int(won))").scalar())
        .selectExpr(
            "won",
            "win_probability AS model_auc",
            "coalesce(type_rate, overall) AS baseline_auc",
        )
    )
    return compute_roc_auc(with_baseline, "won", "model_auc", "baseline_auc")


def win_scores(
    deals: DataFrame, report: RunReport, test_from: date = DEFAULT_TEST_FROM
) -> DataFrame:
    """Score all deals and report the model's performance on the holdout set."""
    output_cols = ["main_id", "split", "won"]
    examples = with_split(deals, test_from).select(
        *output_cols, *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES
    )
    scored = staged(
        with_win_probability(examples).select(
            *output_cols, "win_probability", "dealtype_id"
        )
    )
    report.operation(
        "win_scores", "quality on the test deals", evaluate_holdout(scored)
    )
    return scored.drop("dealtype_id")


def deal_win_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict each deal's win probability from earlier won and lost deals, for forecasting."""
    run = create_trial_run(spark, data_dir)
    scores = win_scores(run.inputs.read("stored_deals"), run.report)
    run.report.save(run.report_folder)
    return scores
