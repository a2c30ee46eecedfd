"""Reconcile the feed stream with the topic stream."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeline.functions.times import HOUR, MICROS_PER_SECOND, period_index
from tapeline.operators.lookups import prepare_for_skew_join
from tapeline.operators.slices import Slices, running_min, running_sum
from tapeline.plans.feed.parsing import get_accepted_trades, parse_messages
from tapeline.plans.topic.records import decoded_trades
from tapeline.session import cached
from tapeline.sources.folder import ParquetFolder
from tapeline.sources.keyed import KeyedTable
from tapeline.streaming.stage import Batch, LiveView, BatchMetrics

_TRADE_KEY = ["symbol", "agg_trade_id"]
_EVENT_SCHEMA = (
    "symbol string, agg_trade_id long, micros long, published boolean, message_id long"
)
_MATCH_SCHEMA = (
    "message_id long, symbol string, agg_trade_id long, matches long, first_sent_at timestamp, "
    "day long"
)
_DEADLINE, _RECORD, _RECEIPT = range(3)


class DeliveryMatch(LiveView):
    """Counts the matching topic records published within ``max_delay`` of each accepted message.

    Events from both streams are persisted, and each batch recomputes the counts for its trade
    keys, so either side can arrive first or arbitrarily late. Running counts over time avoid the
    row explosion that a stream-stream join would produce for duplicate messages and records.
    """

    name = "delivery_match"

    def __init__(
        self,
        messages: DataFrame,
        records: DataFrame,
        home: str,
        max_delay: timedelta = timedelta(minutes=10),
    ) -> None:
        received = get_accepted_trades(parse_messages(messages)).select(
            *_event_columns("received_at", published=False), "message_id"
        )
        sent = decoded_trades(records).select(
            *_event_columns("sent_at", published=True)
        )
        super().__init__(received.unionByName(sent, allowMissingColumns=True), home)
        event_schema = f"{_EVENT_SCHEMA}, hour long"
        self._sightings = ParquetFolder(
            self.spark, f"{home}/sightings", event_schema, ["hour"]
        )
        match_schema = StructType.fromDDL(_MATCH_SCHEMA)
        keys = ["message_id", "day"]
        self._table = KeyedTable(
            self.spark, self.table_path, match_schema, keys, F.col("day")
        )
        self._patience = max_delay // timedelta(microseconds=1)

    def read(self) -> DataFrame:
        return self._table.read().drop("day")

    def process(self, batch: Batch) -> BatchMetrics:
        hour = period_index(F.timestamp_micros("micros"), HOUR)
        with cached(batch.rows.withColumn("hour", hour)) as new_events:
            event_count = self._sightings.append(new_events, batch.write_id).rows
            if not event_count:
                return BatchMetrics(0, 0)
            nearby_events = self._around(
                new_events.agg(F.collect_set("hour")).first()[0]
            )
            trade_keys = prepare_for_skew_join(
                new_events.select(*_TRADE_KEY).distinct()
            )
            with cached(
                nearby_events.join(trade_keys, _TRADE_KEY, "left_semi")
            ) as affected:
                changed_count = self._table.upsert(
                    self._count(affected), batch.number, batch.write_id
                )
        return BatchMetrics(event_count, changed_count)

    def _around(self, hours: list[int]) -> DataFrame:
        """Read the messages that events in ``hours`` can affect, and all their candidate records."""
        hour_offsets = range(math.ceil(self._patience / (HOUR * MICROS_PER_SECOND)) + 1)
        received_hours = sorted(
            {hour - offset for hour in hours for offset in hour_offsets}
        )
        sent_hours = [
            hour + offset for hour in received_hours for offset in hour_offsets
        ]
        nearby_events = self._sightings.read_partitions(sent_hours)
        return nearby_events.filter(
            F.col("published") | F.col("hour").isin(received_hours)
        )

    def _count(self, events: DataFrame) -> DataFrame:
        """Count records between each message's receipt and deadline, scanning each trade backwards."""
        step = F.col("step")
        steps = F.when(F.col("published"), F.lit([_RECORD])).otherwise(
            F.lit([_DEADLINE, _RECEIPT])
        )
        step_micros = F.col("micros") + F.when(
            step == _DEADLINE, self._patience
        ).otherwise(0)
        timeline = events.withColumn("step", F.explode(steps)).withColumn(
            "backwards", -step_micros
        )
        cumulative = Slices(
            timeline, _TRADE_KEY, ["backwards", "step", "message_id"]
        ).scan(
            timeline,
            records=running_sum(F.col("published").cast("long")),
            next_sent=running_min(F.when(F.col("published"), F.col("micros"))),
        )
        match_count = F.max("records") - F.min("records")
        first_sent_at = F.when(match_count > 0, F.timestamp_micros(F.min("next_sent")))
        day = F.floor(F.col("hour") / 24).alias("day")
        by_message = cumulative.filter(~F.col("published")).groupBy(
            "message_id", day, *_TRADE_KEY
        )
        return by_message.agg(
            match_count.alias("matches"), first_sent_at.alias("first_sent_at")
        )


def _event_columns(time_col: str, published: bool) -> list[Column | str]:
    return [
        *_TRADE_KEY,
        F.unix_micros(time_col).alias("micros"),
        F.lit(published).alias("published"),
    ]
