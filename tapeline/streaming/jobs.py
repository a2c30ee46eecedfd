"""Run a streaming job over all available input in a data directory and return its stored output.

When rerun with the same ``work_dir``, a job resumes from its checkpoint and reads only new files.
To run the stages continuously, see :mod:`tapeline.streaming.ingestion`.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tapeline.session import new_workspace_path
from tapeline.sources.tables import read_table, stream_table
from tapeline.sources.topic import format_records
from tapeline.streaming import views
from tapeline.streaming.candles import MinuteCandles
from tapeline.streaming.delivery import DeliveryMatch
from tapeline.streaming.ingestion import Ingestion
from tapeline.streaming.interval_views import OpenGaps, TradingBursts
from tapeline.streaming.lake_writer import MalformedRecordsError
from tapeline.streaming.stage import LiveView


def feed_to_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the feed, publish its trades as keyed, framed Avro, and return the topic records."""
    ingestion = Ingestion.for_replay(
        spark, work_dir or new_workspace_path(spark, "feed_to_topic")
    )
    ingestion.producer(stream_table(spark, data_dir, "feed_messages")).catch_up()
    return format_records(ingestion.topic.read())


def topic_to_lake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode the whole topic into a lake and return its rows. Corrupt records become null rows."""
    ingestion = Ingestion.for_replay(
        spark, work_dir or new_workspace_path(spark, "topic_to_lake")
    )
    ingestion.lake_writer(stream_table(spark, data_dir, "topic_records")).catch_up()
    return ingestion.lake.trades()


def topic_to_lake_strict(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the topic all-or-nothing; report malformed records and committed rows per partition."""
    work_dir = work_dir or new_workspace_path(spark, "topic_to_lake_strict")
    ingestion = Ingestion.for_replay(spark, work_dir, on_malformed="stop")
    writer = ingestion.lake_writer(stream_table(spark, data_dir, "topic_records"))
    try:
        writer.catch_up()
    except StreamingQueryException as error:
        if MalformedRecordsError.__name__ not in str(error):
            raise
    return writer.commit_report(read_table(spark, data_dir, "topic_records"))


def lake_to_curated(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the lake into a sorted, partitioned table and return the table's rows."""
    ingestion = Ingestion.for_replay(
        spark, work_dir or new_workspace_path(spark, "lake_to_curated")
    )
    ingestion.curated_loader(stream_table(spark, data_dir, "lake_rows")).catch_up()
    return ingestion.table.read()


def feed_to_curated(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the feed through the topic and lake into the curated table, and return its rows."""
    ingestion = Ingestion.for_replay(
        spark, work_dir or new_workspace_path(spark, "feed_to_curated")
    )
    for stage in ingestion.stages(stream_table(spark, data_dir, "feed_messages")):
        stage.catch_up()
    return ingestion.table.read()


def stream_feed_health(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count accepted and rejected messages per producer in 30-second windows."""
    view_dir = work_dir or new_workspace_path(spark, "feed_health")
    return _catch_up_and_read(
        views.feed_health(stream_table(spark, data_dir, "feed_messages"), view_dir)
    )


def stream_dedup_trades(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate topic trades that were resent or received twice, however late the duplicate."""
    view_dir = work_dir or new_workspace_path(spark, "distinct_trades")
    return _catch_up_and_read(
        views.distinct_trades(stream_table(spark, data_dir, "topic_records"), view_dir)
    )


def stream_minute_candles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update one-minute candles as lake files arrive, correcting them for late trades."""
    view_dir = work_dir or new_workspace_path(spark, "minute_candles")
    return _catch_up_and_read(
        MinuteCandles(stream_table(spark, data_dir, "lake_rows"), view_dir)
    )


def stream_last_trade(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a live ticker of the latest trade for each symbol."""
    view_dir = work_dir or new_workspace_path(spark, "last_trades")
    return _catch_up_and_read(
        views.last_trades(stream_table(spark, data_dir, "topic_records"), view_dir)
    )


def stream_price_move_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert when the price range within a five-minute sliding window is at least one percent."""
    view_dir = work_dir or new_workspace_path(spark, "price_move_alerts")
    return _catch_up_and_read(
        views.price_move_alerts(stream_table(spark, data_dir, "raw_trades"), view_dir)
    )


def stream_trading_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize trades into bursts, merging bursts when a late trade bridges their gap."""
    view_dir = work_dir or new_workspace_path(spark, "trading_bursts")
    return _catch_up_and_read(
        TradingBursts(stream_table(spark, data_dir, "raw_trades"), view_dir)
    )


def stream_open_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Monitor the topic for missing trade IDs, shrinking or closing gaps as late trades arrive."""
    view_dir = work_dir or new_workspace_path(spark, "open_gaps")
    return _catch_up_and_read(
        OpenGaps(stream_table(spark, data_dir, "topic_records"), view_dir)
    )


def stream_delivery_match(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the matching topic records published within ten minutes of each accepted message."""
    messages = stream_table(spark, data_dir, "feed_messages")
    records = stream_table(spark, data_dir, "topic_records")
    view_dir = work_dir or new_workspace_path(spark, "delivery_match")
    return _catch_up_and_read(DeliveryMatch(messages, records, view_dir))


def _catch_up_and_read(view: LiveView) -> DataFrame:
    view.catch_up()
    return view.read()
