"""Tests for model quality on held-out rows, data leakage and edge-case inputs."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import read_audit_metrics
from tests.comparison import row_multiset, read_raw_rows
from tests.fixtures import scale_dir
from tests.odd_tables import FIRST_DAY
from tierlake.plans.learning import (
    brewery_type,
    delisting,
    duplicate_matcher,
    missing_state,
)
from tierlake.sources.inputs import read_input


def read_labels(data_dir: str, field: str) -> dict[int, str]:
    rows = read_raw_rows(data_dir, "breweries")
    return {row["record_no"]: (row[field] or "").strip(" ").lower() for row in rows}


def accuracy(predictions_df, labels: dict[int, str]) -> float:
    held_out = [
        row for row in predictions_df.collect() if row["row_kind"] == "held_out"
    ]
    assert len(held_out) >= 500
    return sum(row[2] == labels[row["record_no"]] for row in held_out) / len(held_out)


def test_type_classifier_outperforms_majority_class_baseline(spark, lake):
    data_dir = scale_dir("sf0.01")
    predictions_df = brewery_type.predict_brewery_type(spark, data_dir, lake.root)
    held_out_accuracy = accuracy(predictions_df, read_labels(data_dir, "brewery_type"))
    (metrics,) = read_audit_metrics(lake, "brewery_type_model")
    assert held_out_accuracy == pytest.approx(metrics["accuracy"])
    assert held_out_accuracy >= metrics["baseline"] + 0.15


def test_state_predictions_meet_accuracy_threshold(spark):
    data_dir = scale_dir("sf0.01")
    predictions_df = missing_state.predict_missing_state(spark, data_dir)
    assert accuracy(predictions_df, read_labels(data_dir, "state_province")) >= 0.85


def test_duplicate_matcher_meets_f1_threshold(spark):
    data_dir = scale_dir("sf0.01")
    positive_ids = {
        row["pair_id"]
        for row in read_raw_rows(data_dir, "match_labels")
        if row["is_same"]
    }
    scored = duplicate_matcher.learn_duplicate_matcher(spark, data_dir).collect()
    held_out = [row for row in scored if row["row_kind"] == "held_out"]
    confusion = Counter(
        (row["predicted_same"], row["pair_id"] in positive_ids) for row in held_out
    )
    true_positives = confusion[True, True]
    errors = confusion[True, False] + confusion[False, True]
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.8


def test_delisting_model_meets_auc_threshold(spark):
    scored = delisting.predict_delisting(spark, scale_dir("sf0.1")).toPandas()
    n_positive = scored.delisted.sum()
    n_negative = (~scored.delisted).sum()
    u_statistic = (
        scored.risk.rank()[scored.delisted].sum() - n_positive * (n_positive + 1) / 2
    )
    assert min(n_positive, n_negative) >= 200
    assert u_statistic / (n_positive * n_negative) >= 0.62


@pytest.mark.parametrize(
    ("predict", "field"),
    [
        (brewery_type.classify_types, "brewery_type"),
        (missing_state.infer_states, "state_province"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_dir, lake, predict, field
):
    df = read_input(spark, odd_dir, "breweries")
    labels = read_labels(odd_dir, field)
    train_labels = {
        record_no: label
        for record_no, label in labels.items()
        if label and record_no % 5
    }
    predictions = row_multiset(predict(df, lake))
    assert sorted(row[0] for row in predictions.elements()) == sorted(
        labels.keys() - train_labels
    )
    assert {row[2] for row in predictions} <= set(train_labels.values())

    is_held_out = (F.col("record_no") % 5 == 0) & (F.trim(field) != "")
    relabelled_df = df.withColumn(
        field, F.when(is_held_out, "other").otherwise(F.col(field))
    )
    assert row_multiset(predict(relabelled_df.repartition(2), lake)) == predictions


def test_match_scores_are_symmetric(spark, odd_dir, lake):
    pairs_df, listings_df = (
        read_input(spark, odd_dir, name) for name in ("match_labels", "breweries")
    )
    swapped_df = pairs_df.withColumns(
        {"left_no": F.col("right_no"), "right_no": F.col("left_no")}
    )
    scores, swapped_scores = (
        dict(
            duplicate_matcher.match_pairs(df, listings_df, lake)[
                "pair_id", "match_score"
            ].collect()
        )
        for df in (pairs_df, swapped_df)
    )
    assert scores == swapped_scores
    assert scores and all(0 <= score <= 1 for score in scores.values())


def test_snapshots_after_cutoff_do_not_leak_into_risk_scores(spark, odd_dir, lake):
    snapshots_df = read_input(spark, odd_dir, "brewery_snapshots")
    cutoff = FIRST_DAY + timedelta(9)
    risks = delisting.backtest(snapshots_df, lake).collect()
    assert {row["cutoff_date"] for row in risks} == {cutoff}
    (metrics,) = read_audit_metrics(lake, "delisting_labels")
    assert metrics["dates_left_out"][str(FIRST_DAY + timedelta(3))] == "too_small"
    as_of_cutoff_df = snapshots_df.where(F.col("snapshot_date") <= cutoff)
    expected = dict(delisting.delisting_risks(as_of_cutoff_df, lake, cutoff).collect())
    assert {row["id"]: row["risk"] for row in risks} == expected


def test_backtest_is_empty_when_snapshots_span_less_than_a_week(spark, odd_dir, lake):
    snapshots_df = read_input(spark, odd_dir, "brewery_snapshots")
    short_history_df = snapshots_df.where(
        F.col("snapshot_date") < FIRST_DAY + timedelta(7)
    )
    assert delisting.backtest(short_history_df, lake).count() == 0
