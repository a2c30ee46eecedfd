"""Stage 1: validate raw feed messages and publish them to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.plans.feed import parsing
from tapeline.plans.feed.subscriptions import to_stream_names
from tapeline.plans.topic.records import DEFAULT_SCHEMA_ID, encode_trades
from tapeline.schemas import RecordSchema
from tapeline.session import cached
from tapeline.sources.topic import Topic
from tapeline.streaming.stage import Batch, Stage, BatchMetrics

_ARRIVAL_ORDER = ("ingestion_time", "message_id")


class Producer(Stage):
    """Publishes valid messages as framed Avro keyed by symbol, and quarantines invalid ones.

    If ``symbols`` are given, trades from any other stream are quarantined as ``unsubscribed``.
    """

    name = "producer"

    def __init__(
        self,
        messages: DataFrame,
        topic: Topic,
        quarantine: str,
        checkpoint: str,
        schema: RecordSchema | None = None,
        schema_id: int = DEFAULT_SCHEMA_ID,
        symbols: list[str] | None = None,
    ) -> None:
        super().__init__(messages, checkpoint)
        self.topic = topic
        self.rejects = parsing.open_quarantine_folder(self.spark, quarantine)
        self._schema = schema or RecordSchema.load()
        self._schema_id = schema_id
        self._symbols = symbols

    def process(self, batch: Batch) -> BatchMetrics:
        parsed = parsing.parse_messages(batch.rows)
        if self._symbols:
            is_subscribed = F.array_contains(
                to_stream_names(F.lit(self._symbols)), F.col("stream")
            )
            reject_reason = F.when(is_subscribed, None).otherwise("unsubscribed")
            parsed = parsed.withColumn("reason", F.coalesce("reason", reject_reason))
        # Keep the raw payload only for rejected messages, since it is most of a row's size.
        rejected_payload = F.when(F.isnotnull("reason"), F.col("value"))
        with cached(parsed.withColumn("value", rejected_payload).drop("stream")) as df:
            rejected_count = self.rejects.append(
                parsing.get_rejected_messages(df), batch.write_id
            ).rows
            trades = parsing.get_accepted_trades(df)
            records = encode_trades(
                trades, self._schema, self._schema_id, _ARRIVAL_ORDER
            )
            published_count = self.topic.publish(records, batch.write_id)
        return BatchMetrics(
            published_count + rejected_count, published_count, rejected_count
        )
