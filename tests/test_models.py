"""Tests that models beat simple baselines on held-out data without data leakage."""

import logging
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from ledgerlift import models
from ledgerlift.errors import InvalidArgument
from ledgerlift.models.categories import predict_categories
from ledgerlift.models.forecast import forecast_volume
from ledgerlift.models.lapse import compute_churn_scores
from ledgerlift.sources.files import CATEGORIES, TRANSACTIONS, read_tables
from tests import odd_tables
from tests.comparison import assert_same_rows, create_duckdb_connection, physical_plan
from tests.odd_tables import at

PURCHASES_SQL = """SELECT *, transaction_date::DATE AS day FROM source_transactions
               WHERE customer_id IS NOT NULL AND day IS NOT NULL
                 AND amount > 0 AND isfinite(amount)"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_imputation_beats_customer_median_baseline(spark, medium_dir, caplog):
    with caplog.at_level(logging.INFO, "ledgerlift"):
        result = models.impute_missing_amounts(spark, medium_dir)
    model_error, baseline_error, row_count, expected_count = (
        create_duckdb_connection(medium_dir, result=result).sql("""WITH training AS (
               FROM source_transactions
               WHERE loaded_at < '2025-05-01' AND amount > 0 AND isfinite(amount)
           ), medians AS (SELECT customer_id, median(amount) AS own FROM training GROUP BY 1),
           judged AS (
               SELECT *, coalesce(own, (SELECT median(amount) FROM training)) AS by_rule,
                      CASE WHEN amount > 0 AND isfinite(amount) THEN amount END AS truth
               FROM result LEFT JOIN medians USING (customer_id)
           )
           SELECT avg(abs(ln(predicted_amount / truth))), avg(abs(ln(by_rule / truth))),
                  count(predicted_amount),
                  (SELECT count(*) FROM source_transactions
                   WHERE amount IS NULL OR loaded_at >= '2025-05-01')
           FROM judged""").fetchall()[0]
    )
    assert model_error <= baseline_error and row_count == expected_count
    assert f"error {str(model_error)[:8]}" in caplog.text


@pytest.mark.parametrize(
    "trained_on, expected", [([4.0, math.inf, -1.0], 4.0), ([], None)]
)
def test_imputation_ignores_amounts_after_training_cutoff(
    spark, tmp_path, trained_on, expected
):
    rows = [(1, "A", None, amount, at("2025-01-01")) for amount in trained_on]
    rows += [
        (2, customer_id, None, 900.0, at("2025-05-01"))
        for customer_id in ("A", "new", None)
    ]
    source_dir = odd_tables.write(tmp_path, source_transactions=rows)
    result = models.impute_missing_amounts(spark, source_dir)
    assert_same_rows(result.select("predicted_amount"), [(expected,)] * 3)


def test_category_predictions_beat_nearest_centroid_baseline(spark, medium_dir, caplog):
    with caplog.at_level(logging.INFO, "ledgerlift"):
        predictions = models.infer_customer_category(spark, medium_dir)
    expected = create_duckdb_connection(medium_dir).sql(
        f"""SELECT customer_id, sum(amount), any_value(customer_category)
            FROM ({PURCHASES_SQL}) LEFT JOIN customer_categories USING (customer_id) GROUP BY 1"""
    )
    assert_same_rows(predictions.drop("predicted_category"), expected.fetchall())
    result = predictions.toPandas()
    labelled = result.dropna(subset="known_category")
    log_amounts = np.log(labelled.total_amount)
    centroids = log_amounts.groupby(labelled.known_category).mean()
    baseline = centroids.index[
        np.abs(log_amounts.to_numpy()[:, None] - centroids.to_numpy()).argmin(axis=1)
    ]
    assert set(result.predicted_category) == set(centroids.index)
    labels = labelled.known_category
    accuracy = (labelled.predicted_category == labels).mean()
    assert accuracy >= (baseline == labels).mean()
    assert (
        f"accuracy {str(accuracy)[:8]}" in caplog.text
        and f"on {len(labels)} " in caplog.text
    )


def test_category_inference_enforces_max_categories(spark, small_dir):
    with pytest.raises(InvalidArgument, match="max_categories"):
        models.infer_customer_category(spark, small_dir, max_categories=2)


def test_category_predictions_match_leave_one_out_training(spark, odd_dir):
    transactions, categories = read_tables(spark, odd_dir, TRANSACTIONS, CATEGORIES)
    predictions = predict_categories(transactions, categories)
    for customer_id in ("C001", "C007", ""):
        is_held_out = col("customer_id") == customer_id
        leave_one_out = predict_categories(transactions, categories.where(~is_held_out))
        assert (
            leave_one_out.where(is_held_out).first()[-1]
            == predictions.where(is_held_out).first()[-1]
        )


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([], [None, None]),
        ([("A", "Gold")], [None, "Gold"]),
        ([("A", "Gold"), ("B", "Tin")], ["Tin", "Gold"]),
    ],
)
def test_category_predictions_with_few_or_no_labels(spark, tmp_path, labels, expected):
    now = at("2025-01-01")
    rows = [(1, "A", now, 5.0, now), (2, "B", now, 5.0, now)]
    source_dir = odd_tables.write(
        tmp_path, source_transactions=rows, customer_categories=labels
    )
    predictions = (
        models.infer_customer_category(spark, source_dir)
        .orderBy("customer_id")
        .collect()
    )
    assert [row.predicted_category for row in predictions] == expected


def test_churn_scores_beat_recency_baseline_without_leakage(spark, medium_dir):
    scores = (
        models.customer_lapse_scores(spark, medium_dir)
        .toPandas()
        .set_index("customer_id")
    )
    expected = create_duckdb_connection(medium_dir).sql("""SELECT customer_id,
                  DATE '2025-04-01' - (max(day) FILTER (day < '2025-04-01')) AS recency_days,
                  NOT bool_or(day BETWEEN '2025-04-01' AND '2025-06-30')
           FROM (SELECT *, transaction_date::DATE AS day FROM source_transactions)
           WHERE customer_id IS NOT NULL AND amount > 0 AND isfinite(amount)
           GROUP BY 1 HAVING recency_days IS NOT NULL""")
    assert sorted(scores[["recency_days", "lapsed"]].itertuples()) == sorted(
        expected.fetchall()
    )
    baseline_auc = area_under_roc(scores.recency_days, scores.lapsed)
    assert area_under_roc(scores.lapse_score, scores.lapsed) > baseline_auc

    history_df = TRANSACTIONS.read(spark, medium_dir).where(
        "transaction_date < '2025-04-01'"
    )
    history_only_scores = (
        compute_churn_scores(history_df, "2025-04-01", 91)
        .toPandas()
        .set_index("customer_id")
    )
    assert np.allclose(
        history_only_scores.lapse_score[scores.index], scores.lapse_score
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_segments_converge_with_low_within_cluster_variance(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    segments = models.customer_segments(spark, source_dir)
    features = ["recency_days", "purchase_count", "mean_amount"]
    expected = create_duckdb_connection(source_dir).sql(
        f"""SELECT customer_id, max(max(day)) OVER () - max(day), count(*), avg(amount)
            FROM ({PURCHASES_SQL}) GROUP BY 1"""
    )
    assert_same_rows(segments.select("customer_id", *features), expected.fetchall())
    result = segments.toPandas()
    log_features = np.log1p(result[features])
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(result.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4] and result.recency_days.min() == 0
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert distances[np.arange(len(result)), result.segment].sum() <= scaled.size / 2


def test_forecast_beats_weekday_median_baseline_without_leakage(spark, medium_dir):
    result = models.daily_volume_forecast(spark, medium_dir)
    row_count, mismatched_actuals, model_error, baseline_error = (
        create_duckdb_connection(medium_dir, result=result).sql("""WITH daily AS (
               SELECT transaction_date::DATE AS day, count(*) AS n,
                      coalesce(customer_category, 'Unknown') AS category
               FROM source_transactions LEFT JOIN customer_categories USING (customer_id)
               GROUP BY ALL
           ), by_rule AS (
               SELECT category, dayofweek(day) AS weekday, median(n) AS usual FROM daily
               WHERE DATE '2025-06-01' - day BETWEEN 1 AND 56 GROUP BY ALL
           )
           SELECT count(*), count(*) FILTER (actual_rows <> coalesce(n, 0)),
                  avg(abs(forecast_rows - actual_rows)), avg(abs(usual - actual_rows))
           FROM result
           LEFT JOIN daily d ON d.day = transaction_day AND d.category = customer_category
           JOIN by_rule r ON r.category = customer_category
                         AND weekday = dayofweek(transaction_day)""").fetchall()[0]
    )
    assert (row_count, mismatched_actuals) == (
        4 * 28,
        0,
    ) and model_error <= baseline_error

    transactions, categories = read_tables(spark, medium_dir, TRANSACTIONS, CATEGORIES)
    history_df = transactions.where("transaction_date < '2025-06-01'")
    history_only_forecast = forecast_volume(history_df, categories, "2025-06-01")
    assert_same_rows(
        history_only_forecast.drop("actual_rows"), result.drop("actual_rows")
    )


def test_forecast_respects_history_weeks_and_pushes_down_date_filter(
    spark, small_dir, setting
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    sources = read_tables(spark, small_dir, TRANSACTIONS, CATEGORIES)
    previous_week = forecast_volume(*sources, "2025-05-25", 7)
    forecast = forecast_volume(*sources, "2025-06-01", 7, history_weeks=1)
    assert "LessThan(transaction_date" in physical_plan(forecast)
    shifted_columns = [
        "transaction_day + 7",
        "customer_category",
        "DOUBLE(actual_rows)",
    ]
    assert_same_rows(
        forecast.drop("actual_rows"), previous_week.selectExpr(*shifted_columns)
    )


@pytest.fixture
def lone_purchase_dir(tmp_path):
    rows = [(1, "A", at("2025-03-01"), 1.7e308, at("2025-03-01"))] * 2
    rows.append((2, None, None, None, at("2025-03-01")))
    return odd_tables.write(tmp_path, source_transactions=rows)


@pytest.mark.parametrize("folder", ["odd_dir", "lone_purchase_dir"])
@pytest.mark.parametrize(
    "job, in_range",
    [
        (models.impute_missing_amounts, lambda amount: 0 < amount < math.inf),
        (models.customer_lapse_scores, lambda score: 0 <= score <= 1),
        (models.customer_segments, lambda segment: segment in range(5)),
        (models.daily_volume_forecast, lambda volume: 0 <= volume < math.inf),
    ],
)
def test_predictions_stay_in_range_on_edge_cases(spark, request, folder, job, in_range):
    predictions = [
        row[-1] for row in job(spark, request.getfixturevalue(folder)).collect()
    ]
    assert predictions and all(map(in_range, predictions))
