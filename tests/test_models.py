"""Test model persistence and model quality on held-out data and injected anomalies."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworth import Tables
from tallyworth.analytics import segments
from tallyworth.analytics.unusual import score_entry_anomalies
from tallyworth.jobs import models
from tallyworth.operators.prices import accepted_prices
from tallyworth.plans import audits
from tallyworth.plans.inputs import TRAINING_CUTOFF
from tests.rows import (
    collect_multiset,
    make_multiset,
    day,
    entry,
    make_dataframe,
    price,
    write_tables,
)


def test_segments_are_compact_deterministic_and_persisted(
    spark, larger_sample_dir, tmp_path
):
    segmented_df = models.segment_portfolios(
        Tables(spark, larger_sample_dir), str(tmp_path)
    )
    pdf = segmented_df.toPandas()
    shares = pdf[list(segments.SHARE_COLUMNS)].to_numpy()
    labels = pdf["segment"].to_numpy()
    assert set(labels) == set(range(5)) and np.allclose(shares.sum(axis=1), 1)

    means = np.array([shares[labels == segment].mean(axis=0) for segment in range(5)])
    sq_distances = ((shares[:, None] - means) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        sq_distances[range(len(labels)), labels].sum()
        <= shares.var(axis=0).sum() * len(labels) / 2
    )

    centroids = models.load_centroids(spark, str(tmp_path))
    unlabelled_df = segmented_df.drop("segment").repartition(7)
    assert segments.fit_centroids(unlabelled_df) == centroids
    assert collect_multiset(
        segments.assign_segments(unlabelled_df, centroids)
    ) == collect_multiset(segmented_df)


def test_segmentation_separates_portfolios_with_similar_shares(spark):
    shares_df = spark.range(200).selectExpr(
        "0.5D + id / 1e6 AS index_share",
        "0.5D - id / 1e6 AS speculative_share",
        "0D AS leveraged_share",
        "0D AS savings_share",
    )
    pdf = segments.assign_segments(
        shares_df, segments.fit_centroids(shares_df)
    ).toPandas()
    residuals = pdf["index_share"] - pdf.groupby("segment")["index_share"].transform(
        "mean"
    )
    assert (
        pdf["segment"].nunique() == 5
        and residuals.var() < pdf["index_share"].var() / 10
    )


@pytest.mark.parametrize("portfolios", [0, 3])
def test_too_few_distinct_allocations_yield_fewer_segments(spark, tmp_path, portfolios):
    input_dir = write_tables(
        tmp_path / "in",
        ledger_entries=[
            entry(None, "Fund", 1, portfolio_id=i) for i in range(portfolios)
        ],
        asset_values=[
            price("2020-01-01", "Fund", 1, portfolio_id=i) for i in range(portfolios)
        ],
        cash_accounts=[],
    )
    segmented_df = models.segment_portfolios(Tables(spark, input_dir), str(tmp_path))
    assert [row.segment for row in segmented_df.collect()] == [0] * portfolios


def test_type_model_beats_majority_class_baseline_on_test_set(
    spark, larger_sample_dir, tmp_path
):
    tables = Tables(spark, larger_sample_dir)
    scored_df = models.train_type_model(tables, str(tmp_path), TRAINING_CUTOFF)
    features_df = tables.ledger_entries.selectExpr(
        "entry_id", "unit_type", "sign(qty) AS sign"
    )
    rows = scored_df.join(features_df, "entry_id").collect()
    assert len(rows) == tables.ledger_entries.count()

    train_counts = defaultdict(Counter)
    for row in rows:
        train_counts[row.unit_type, row.sign][row.transaction_type] += (
            row.role == "train"
        )
    test_rows = [row for row in rows if row.role == "test"]
    majority_types = {
        key: type_counts.most_common(1)[0][0]
        for key, type_counts in train_counts.items()
    }
    baseline_correct = sum(
        majority_types[row.unit_type, row.sign] == row.transaction_type
        for row in test_rows
    )
    model_correct = sum(row.predicted_type == row.transaction_type for row in test_rows)
    assert model_correct >= baseline_correct + 0.05 * len(test_rows)

    accuracy_rows = spark.read.parquet(
        str(tmp_path / "type_accuracy.parquet")
    ).collect()
    assert sum(row.correct for row in accuracy_rows) == model_correct

    unlabelled_df = tables.ledger_entries.drop("transaction_type")
    rescored_df = models.predict_with_stored_rules(unlabelled_df, str(tmp_path))
    assert collect_multiset(
        rescored_df, "entry_id", "predicted_type"
    ) == collect_multiset(scored_df, "entry_id", "predicted_type")


@pytest.mark.parametrize("early_type", ["fee", "Fee"])
def test_type_model_trains_only_on_known_types_entered_before_cutoff(
    spark, tmp_path, early_type
):
    ledger_rows = [
        entry(
            "2020-01-01", "cash", -1, kind=early_type, entered_at="2020-06-30T23:59:59"
        ),
        entry("2020-01-01", "cash", -1, kind="sell", entered_at="2020-07-01"),
        entry(None, None, None, None, None, None),
    ]
    tables = Tables(spark, write_tables(tmp_path / "in", ledger_entries=ledger_rows))
    scored_df = models.train_type_model(tables, str(tmp_path), TRAINING_CUTOFF)
    expected_role, expected_type = (
        ("train", "fee") if early_type == "fee" else ("unlabelled", None)
    )
    assert collect_multiset(scored_df, "role", "predicted_type") == make_multiset(
        (expected_role, expected_type),
        ("test", expected_type),
        ("unlabelled", expected_type),
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    """Portfolio 2's trades are 1,000 times larger than portfolio 1's and entered 30 days later."""
    rng = random.Random(0)
    unit_prices = {"Fund": 100, "Coin": 0.01, "Fnud": 100}
    trade_profiles = {1: (500, 0), 2: (500000, 30)}

    def make_trade(portfolio_id, name=None, scale=1.0, delay_days=None):
        typical_amount, typical_delay_days = trade_profiles[portfolio_id]
        name = name or rng.choice(["Fund", "Coin"])
        date = day("2020-01-01") + timedelta(days=rng.randrange(300))
        qty = round(
            scale * typical_amount * rng.lognormvariate(0, 0.4) / unit_prices[name], 4
        )
        entered_at = date + timedelta(
            days=typical_delay_days if delay_days is None else delay_days
        )
        return entry(
            date, name, qty, portfolio_id=portfolio_id, entered_at=str(entered_at)
        )

    anomalies = [
        (make_trade(1, scale=1000), "size"),
        (make_trade(2, scale=0.01), "size"),
        (make_trade(2, scale=-1), "size"),
        (make_trade(1, name="Fnud"), "asset"),
        ({**make_trade(2, name="Fund"), "name": None}, "asset"),
        (make_trade(1, delay_days=30), "timing"),
        (make_trade(2, delay_days=-365), "timing"),
    ]
    ledger_rows = [
        make_trade(portfolio_id) for portfolio_id in trade_profiles for _ in range(300)
    ] + [row for row, _ in anomalies]
    price_rows = [
        price("2020-01-01", name, unit_price, portfolio_id=portfolio_id)
        for portfolio_id in trade_profiles
        for name, unit_price in unit_prices.items()
    ]
    prices_df = accepted_prices(make_dataframe(spark, "asset_values", price_rows))
    scored_df = score_entry_anomalies(
        make_dataframe(spark, "ledger_entries", ledger_rows), prices_df
    )
    top_scored_df = scored_df.orderBy(scored_df.score.desc()).limit(len(anomalies))
    assert collect_multiset(top_scored_df, "entry_id", "main_reason") == Counter(
        (row["entry_id"], reason) for row, reason in anomalies
    )


def test_most_anomalies_injected_into_samples_score_above_95th_percentile(
    spark, larger_sample_dir
):
    """The anomalies are synthetic: a shifted decimal point, a wrong year and a misspelled name."""
    tables = Tables(spark, larger_sample_dir)
    hash_bucket = F.pmod(F.xxhash64("entry_id"), 500)
    corruptions = {
        "qty": F.col("qty") * 100,
        "date": F.add_months("date", -12),
        "name": F.reverse("name"),
    }
    ledger_df = tables.ledger_entries.withColumns(
        {
            column: F.when(hash_bucket == bucket_id, corrupted_value).otherwise(
                F.col(column)
            )
            for bucket_id, (column, corrupted_value) in enumerate(corruptions.items())
        }
    )
    scored_df = score_entry_anomalies(ledger_df, accepted_prices(tables.asset_values))
    pdf = scored_df.select(hash_bucket.alias("slip"), "score").toPandas()
    recall = (pdf["score"] > pdf["score"].quantile(0.95)).groupby(pdf["slip"]).mean()
    assert recall[[0, 1, 2]].min() >= 0.8, recall[:3]


def test_every_messy_entry_gets_one_finite_score(spark, messy_dir):
    scores_pdf = (
        audits.unusual_entries(spark, messy_dir).select("entry_id", "score").toPandas()
    )
    entry_count = Tables(spark, messy_dir).ledger_entries.count()
    assert len(scores_pdf) == scores_pdf["entry_id"].nunique() == entry_count
    assert np.isfinite(scores_pdf["score"]).all() and (scores_pdf["score"] >= 0).all()
