"""Tests that jobs which sample, iterate, fit models or write output handle empty input tables."""

import pytest

from tapeline.catalog import discover_jobs
from tapeline.sources.tables import TABLES
from tests.builders import add_rows


@pytest.mark.parametrize(
    "name",
    [
        "feed_to_curated",
        "lake_compaction",
        "curated_upsert_from_lake",
        "gaps_during_outages",
        "price_move_events",
        "asset_conversion_routes",
        "correlated_symbol_groups",
        "stream_minute_candles",
        "stream_open_gaps",
        "stream_delivery_match",
        "next_taker_side_model",
        "hourly_activity_forecast",
        "market_regime_clusters",
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    for table in TABLES:
        add_rows(tmp_path, table, [])
    assert discover_jobs()[name](spark, str(tmp_path)).collect() == []
