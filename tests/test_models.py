"""Models are evaluated on held-out data and must not leak future information."""

import math
import random

import numpy as np
import pytest

from tapeline.crosscheck import load_crosscheck_sql
from tapeline.plans.models import jobs
from tapeline.plans.models.activity import backtest_activity
from tapeline.plans.models.anomalies import detect_anomalous_episodes
from tapeline.plans.models.taker_side import backtest_taker_side
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    START_MS,
    curated_row,
    frame,
    from_epoch_ms,
    collect_sorted,
)
from tests.compare import find_differences, run_sql, sql_rows

SPLIT_MS = START_MS + DAY


def test_taker_side_model_beats_base_rate(spark, larger_dir, tmp_path):
    predictions = jobs.next_taker_side_model(spark, larger_dir, str(tmp_path)).collect()
    query = load_crosscheck_sql(jobs.next_taker_side_model, "taker_sides")
    trades = run_sql(query, larger_dir).to_pandas()
    is_training = trades["trade_time"] < jobs.TRAIN_UNTIL
    held_out = trades.loc[~is_training, ["symbol", "agg_trade_id", "is_buyer_maker"]]
    assert sorted(row[:3] for row in predictions) == sorted(
        held_out.itertuples(index=False)
    )

    def log_loss(probabilities: list[float]) -> float:
        likelihoods = [
            p if row.is_buyer_maker else 1 - p
            for row, p in zip(predictions, probabilities)
        ]
        return -np.log(likelihoods).mean()

    model_loss = log_loss([row.probability for row in predictions])
    baseline_loss = log_loss(
        [trades.loc[is_training, "is_buyer_maker"].mean()] * len(predictions)
    )
    assert model_loss <= 0.97 * baseline_loss
    (reported,) = collect_sorted(spark.read.parquet(str(tmp_path / "errors")))
    assert reported == pytest.approx((len(predictions), model_loss, baseline_loss))


def test_taker_side_model_has_no_lookahead_bias(spark):
    def predict_probabilities(flipped_from: int) -> list[tuple]:
        rows = [
            curated_row(n, trade_time=SPLIT_MS + n, is_buyer_maker=n < flipped_from)
            for n in range(-30, 20)
        ]
        rows.append(curated_row(-99, symbol="UNSEEN", trade_time=SPLIT_MS))
        backtest = backtest_taker_side(
            frame(spark, "raw_trades", rows), from_epoch_ms(SPLIT_MS)
        )
        return collect_sorted(backtest.predictions, "agg_trade_id", "probability")

    one_sided = dict(predict_probabilities(99))
    flipped = dict(predict_probabilities(10))
    assert all(
        0 < probability < 1 for probability in [*one_sided.values(), *flipped.values()]
    )
    for trade_id in [-99, *range(11)]:
        assert flipped[trade_id] == pytest.approx(one_sided[trade_id])


def test_activity_forecast_mae_is_within_tolerance_of_best_baseline(
    spark, larger_dir, tmp_path
):
    query = load_crosscheck_sql(jobs.hourly_activity_forecast, "hourly_trade_counts")
    counts = {
        (symbol, hour): count for symbol, hour, count in sql_rows(query, larger_dir)
    }
    split_hour = SPLIT_MS // HOUR
    forecasts = collect_sorted(
        jobs.hourly_activity_forecast(spark, larger_dir, str(tmp_path))
    )
    assert len(forecasts) == 24 * len(
        {symbol for symbol, hour in counts if hour < split_hour}
    )

    errors = []
    for symbol, hour_start, actual, forecast in forecasts:
        hour = int(hour_start.timestamp()) // 3_600
        assert actual == counts.get((symbol, hour), 0)
        assert 0 <= forecast < math.inf
        mean = np.mean(
            [counts.get((symbol, h), 0) for h in range(split_hour - 96, split_hour)]
        )
        previous_count = counts.get((symbol, hour - 1), 0)
        errors.append(
            [abs(predicted - actual) for predicted in (forecast, previous_count, mean)]
        )
    model_mae, *baseline_maes = np.mean(errors, axis=0)
    assert model_mae <= 1.15 * min(baseline_maes)
    (reported,) = collect_sorted(spark.read.parquet(str(tmp_path / "errors")))
    assert reported == pytest.approx((model_mae, *baseline_maes))


def test_activity_forecast_has_no_lookahead_bias(spark):
    def compute_forecasts(extra_trades: int) -> list[float]:
        rows = [
            curated_row(n, trade_time=SPLIT_MS + hour * HOUR)
            for hour in range(-30, 24)
            for n in range(3 + hour % 5 + extra_trades * (hour >= 6))
        ]
        backtest = backtest_activity(
            frame(spark, "raw_trades", rows), from_epoch_ms(SPLIT_MS)
        )
        return [
            forecast
            for _, forecast in collect_sorted(
                backtest.predictions, "hour_start", "forecast"
            )
        ]

    baseline = compute_forecasts(0)
    with_surge = compute_forecasts(50)
    assert with_surge[:7] == pytest.approx(baseline[:7])
    assert with_surge[7:] != pytest.approx(baseline[7:])


def test_regimes_are_compact_clusters_of_hourly_features(spark, data_dir):
    regimes_df = jobs.market_regime_clusters(spark, data_dir)
    expected_features = run_sql(
        load_crosscheck_sql(jobs.market_regime_clusters, "hourly_traits"), data_dir
    )
    assert find_differences(regimes_df.drop("regime"), expected_features) == []

    features = regimes_df.drop("symbol", "hour_start").toPandas()
    labels = features.pop("regime").to_numpy()
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(points)), labels]
    assert np.mean(squared_errors <= squared_distances.min(axis=1)) >= 0.97
    assert squared_errors.sum() <= 0.65 * (points**2).sum()


def test_detects_injected_anomalies_without_false_positives(spark):
    # Twenty hours of synthetic trades in five-minute periods, with three injected anomalies.
    rng, price, rows = random.Random(10), 100.0, []
    for period in range(240):
        for i in range(12):
            values = {
                "quantity": f"{rng.uniform(1, 2):.6f}",
                "is_buyer_maker": i % 2 == 0,
            }
            if period in (50, 51):
                price *= 1.004
                values = {
                    "quantity": f"{rng.uniform(20, 30):.6f}",
                    "is_buyer_maker": False,
                }
            elif period == 120:
                values["quantity"] = "40"
            elif period == 200:
                values["quantity"] = "NaN"
            else:
                price *= math.exp(rng.gauss(0, 0.0003))
            time = START_MS + period * 5 * MINUTE + i * SECOND
            rows.append(
                curated_row(len(rows), price=f"{price:.4f}", trade_time=time, **values)
            )

    def to_time_range(first: int, last: int) -> tuple:
        return from_epoch_ms(START_MS + first * 5 * MINUTE), from_epoch_ms(
            START_MS + (last + 1) * 5 * MINUTE
        )

    episodes_df = detect_anomalous_episodes(frame(spark, "raw_trades", rows))
    assert collect_sorted(episodes_df, "kind", "start_time", "end_time") == [
        ("broken_feed", *to_time_range(200, 200)),
        ("pump", *to_time_range(50, 51)),
        ("wash_trading", *to_time_range(120, 120)),
    ]


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (jobs.next_taker_side_model, "probability"),
        (jobs.hourly_activity_forecast, "forecast"),
        (jobs.unusual_trading_detection, "score"),
    ],
)
def test_model_outputs_are_finite_on_edge_case_rows(spark, awkward_dir, job, column):
    outputs = [row[column] for row in job(spark, awkward_dir).collect()]
    assert outputs and all(0 <= output < math.inf for output in outputs)


def make_steady_trades(symbol: str, periods) -> list[dict]:
    times = [
        START_MS + period * 5 * MINUTE + n * SECOND
        for period in periods
        for n in range(3)
    ]
    return [curated_row(time, symbol=symbol, trade_time=time) for time in times]


def test_scores_thinly_traded_symbols_and_flags_feed_outages(spark):
    rows = make_steady_trades("PAUSING", [*range(50), *range(86, 140)])
    rows += make_steady_trades("DEAD", range(100)) + make_steady_trades(
        "SPARSE", range(0, 140, 14)
    )
    rows += make_steady_trades("THIN", range(129, 140))
    burst_ms = START_MS + 130 * 5 * MINUTE
    rows += [
        curated_row(n, symbol="THIN", price="NaN", trade_time=burst_ms)
        for n in range(40)
    ]

    def to_time_range(first: int, end: int) -> tuple:
        return from_epoch_ms(START_MS + first * 5 * MINUTE), from_epoch_ms(
            START_MS + end * 5 * MINUTE
        )

    episodes_df = detect_anomalous_episodes(frame(spark, "raw_trades", rows))
    assert collect_sorted(episodes_df, "symbol", "kind", "start_time", "end_time") == [
        ("DEAD", "silent_feed", *to_time_range(100, 140)),
        ("PAUSING", "silent_feed", *to_time_range(50, 86)),
        ("THIN", "broken_feed", *to_time_range(130, 131)),
    ]
