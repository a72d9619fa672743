"""Tests for domain classification on held-out texts and sampling rates for target mixtures."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spotledger.llm.domains import fit_domains, predict_domains
from spotledger.llm.mixing import Mixture, resample_documents, fit_rates
from spotledger.llm.queries import read_table
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import collect_by_key, create_documents_df

SCHEMA = "doc_id long, n_tokens long, posterior array<double>"


def count_domain_tokens(rows: list, weight_column: str) -> np.ndarray:
    return sum(
        row[weight_column] * row.n_tokens * np.array(row.posterior) for row in rows
    )


def test_predicts_language_of_held_out_documents(spark, data_root):
    documents_df = read_table(spark, str(data_root / "sf0.01"), "documents")
    train_df = documents_df.filter("doc_id % 2 = 0").withColumnRenamed("lang", "domain")
    model = fit_domains(train_df, ["en", "de", "fr", "es"])
    predictions_df = predict_domains(documents_df.filter("doc_id % 2 = 1"), model)
    assert predictions_df.selectExpr("avg(int(domain = lang))").first()[0] > 0.95


def test_mixed_and_empty_texts_get_soft_domain_assignments(spark):
    rows = [
        ("a a", "x"),
        ("a", "x"),
        ("a", "x"),
        ("b b", "y"),
        ("a b", None),
        ("b", "other"),
    ]
    model = fit_domains(
        spark.createDataFrame(rows, "text string, domain string"), ["x", "y", "z"]
    )
    predictions = collect_by_key(
        predict_domains(
            create_documents_df(spark, [(1, "B " * 50), (2, "a b"), (3, None)]), model
        )
    )
    assert predictions[1]["domain"] == "y" and predictions[1]["posterior"][1] > 0.99
    assert 0.1 < predictions[2]["posterior"][1] < 0.9
    assert predictions[3]["posterior"] == pytest.approx([0.75, 0.25, 0])


def test_rates_for_soft_assignments_meet_token_targets(spark):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([0.9, 0.3, 0.2], 4000).tolist()
    rows = list(zip(range(4000), rng.integers(10, 500, 4000).tolist(), posteriors))
    mixture = Mixture({"x": 2, "y": 5, "z": 3}, total_tokens=800_000)
    fitted_rows = fit_rates(spark.createDataFrame(rows, SCHEMA), mixture).collect()
    assert count_domain_tokens(fitted_rows, "rate") == pytest.approx(
        [160_000, 400_000, 240_000], rel=0.02
    )
    assert count_domain_tokens(fitted_rows, "copies") == pytest.approx(
        count_domain_tokens(fitted_rows, "rate"), rel=0.05
    )
    assert min(row.rate for row in fitted_rows) == 0
    assert all(row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in fitted_rows)


@pytest.mark.parametrize(
    ("mixture", "rates"),
    [
        (Mixture({"x": 1, "y": 1, "absent": 5}), [2 / 3, 2]),
        (Mixture({"x": 1, "y": 1, "absent": 5}, max_rate=1), [1 / 3, 1]),
        (Mixture({"x": 0, "y": 1, "absent": 0}, total_tokens=10**6), [0, 4]),
    ],
)
def test_rates_for_hard_assignments_equal_target_to_source_ratios(
    spark, mixture, rates
):
    rows = [
        (1, 300, [1.0, 0.0, 0.0]),
        (2, 100, [None, 1.0]),
        (3, None, None),
        (None, 0, []),
    ]
    rows_by_id = collect_by_key(fit_rates(spark.createDataFrame(rows, SCHEMA), mixture))
    assert [rows_by_id[1]["rate"], rows_by_id[2]["rate"]] == pytest.approx(rates)
    assert rows_by_id[3]["rate"] == rows_by_id[None]["rate"] >= 0


def test_sampling_is_independent_of_row_order(spark):
    rows = [
        (doc_id, 10, [float(doc_id < 90), float(doc_id >= 90)]) for doc_id in range(120)
    ]
    mixture = Mixture({"x": 1, "y": 1})
    original_result, shuffled_result = (
        collect_sorted_tuples(
            fit_rates(spark.createDataFrame(input_rows, SCHEMA), mixture),
            "doc_id",
            "copies",
        )
        for input_rows in (rows, random.Random(1).sample(rows, len(rows)))
    )
    assert original_result == shuffled_result


def test_resampling_repeats_rows_by_copy_count(spark):
    rates_df = spark.createDataFrame(
        [(1, 2), (1, 2), (2, 0), (None, 1)], "doc_id long, copies long"
    )
    documents_df = create_documents_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")]
    )
    assert collect_sorted_tuples(resample_documents(documents_df, rates_df)) == [
        (None, "d"),
        (1, "a"),
        (1, "a"),
    ]


def test_mixture_rejects_all_zero_weights():
    with pytest.raises(ValueError, match="positive"):
        Mixture({"x": 0})
