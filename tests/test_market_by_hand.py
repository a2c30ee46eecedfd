"""Tests for market jobs against hand-calculated results on a small set of synthetic trades."""

import pytest

from tapeline.plans.market import jobs
from tapeline.plans.quality.jobs import topic_publish_lag
from tests.builders import (
    SECOND,
    START_MS,
    add_rows,
    curated_row,
    from_epoch_ms,
    topic_record,
    trade,
    collect_sorted,
)

# (seconds after START_MS, price, quantity, taker side) for trade IDs 1 to 5.
SAMPLE_TRADES = [
    (0, 100, 1, "buy"),
    (0, 102, 3, "buy"),
    (10, 90, 2, "sell"),
    (60, 90, 1, "sell"),
]
SAMPLE_TRADES += [(180, 110, 3, "buy")]
EXPECTED_RESULTS = {
    jobs.ohlcv_candles: (
        "interval_seconds open high low close volume quote_volume trades",
        [(60, 90, 90, 90, 90, 1, 90, 1), (60, 100, 102, 90, 90, 6, 586, 3)]
        + [(60, 110, 110, 110, 110, 3, 330, 1)]
        + [(seconds, 100, 110, 90, 110, 10, 1006, 5) for seconds in (300, 3600, 86400)],
    ),
    jobs.candles_gap_filled: (
        "trades close volume idle_minutes",
        [(0, 90, 0, 1), (1, 90, 1, 0), (1, 110, 3, 0), (3, 90, 6, 0)],
    ),
    jobs.running_vwap: (
        "agg_trade_id day_volume vwap",
        [
            (1, 1, 100),
            (2, 4, 406 / 4),
            (3, 6, 586 / 6),
            (4, 7, 676 / 7),
            (5, 10, 100.6),
        ],
    ),
    jobs.daily_market_summary: (
        "open close vwap twap change_ratio mover_rank",
        [(100, 110, 100.6, (102 * 10 + 90 * 170 + 110 * 86220) / 86400, 1.1, 1)],
    ),
    jobs.trade_markouts: (
        "horizon_seconds trades winners losers markout_bps",
        [
            (1, 4, 1, 0, 2e4 / 676),
            (10, 4, 0, 2, -46e4 / 676),
            (60, 4, 0, 2, -46e4 / 676),
        ],
    ),
    jobs.ema_rsi_indicators: (
        "close ema_12 ema_26 rsi_14",
        [
            (90, 90, 90, None),
            (90, 90, 90, None),
            (110, 90 + 40 / 13, 90 + 40 / 27, 100),
        ],
    ),
    jobs.price_move_events: (
        "event_no agg_trade_id direction trades",
        [(0, 1, 0, 1), (1, 2, 1, 1), (2, 3, -1, 1), (3, 5, 1, 2)],
    ),
    jobs.taker_sweeps: (
        "first_id last_id levels volume average_price",
        [(1, 2, 2, 4, 101.5)],
    ),
    jobs.taker_flow: (
        "buy_volume sell_volume imbalance cumulative_delta",
        [(7, 3, 0.4, 4)],
    ),
    jobs.max_drawdown: (
        "peak_price trough_time drawdown recovered_time",
        [(102, START_MS / SECOND + 10, 12 / 102, START_MS / SECOND + 180)],
    ),
    jobs.largest_trades: (
        "place agg_trade_id notional",
        [(1, 5, 330), (2, 2, 306), (3, 3, 180), (4, 1, 100), (5, 4, 90)],
    ),
    jobs.rolling_24h_ticker: (
        "trades open last_price high low volume",
        [
            (3, 100, 90, 102, 90, 6),
            (4, 100, 90, 102, 90, 7),
            (5, 100, 110, 110, 90, 10),
        ],
    ),
    jobs.volume_profile: (
        "bin volume_share is_peak",
        [(0, 0.3, 1), (10, 0.1, 0), (12, 0.3, 0), (19, 0.3, 0)],
    ),
}


@pytest.fixture(scope="module")
def tape_dir(tmp_path_factory) -> str:
    rows = [
        curated_row(
            trade_id,
            trade_time=START_MS + second * SECOND,
            price=str(price),
            quantity=str(quantity),
            is_buyer_maker=side == "sell",
        )
        for trade_id, (second, price, quantity, side) in enumerate(
            SAMPLE_TRADES, start=1
        )
    ]
    ignored_rows = [rows[1], curated_row(9, price="NaN")]
    input_dir = tmp_path_factory.mktemp("tape")
    add_rows(input_dir, "raw_trades", [*ignored_rows, *reversed(rows)])
    return str(input_dir)


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_job_matches_hand_calculated_result(spark, tape_dir, job):
    columns, expected = EXPECTED_RESULTS[job]
    result_df = job(spark, tape_dir).selectExpr(
        *(f"double({col}) AS {col}" for col in columns.split())
    )
    assert collect_sorted(result_df) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_publish_lag_uses_nearest_rank_percentiles_and_skips_undecodable_records(
    spark, tmp_path
):
    ingested_trade = trade(ingestion_time=START_MS + 1)
    records = [
        topic_record(ms, ingested_trade, sent_at=from_epoch_ms(START_MS + ms))
        for ms in range(20)
    ]
    add_rows(tmp_path, "topic_records", [*records, topic_record(99, None)])
    lag_df = topic_publish_lag(spark, str(tmp_path))
    assert collect_sorted(lag_df) == [
        (0, from_epoch_ms(START_MS), 20, 8, 17, 18, 18, 1)
    ]
