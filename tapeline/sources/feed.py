"""The landing directory where a socket client writes the exchange's raw messages."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tapeline.schemas import FEED_MESSAGE


def landed_messages(
    reader: DataFrameReader | DataStreamReader, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed messages with the :data:`~tapeline.schemas.FEED_MESSAGE` schema.

    ``text`` files contain one message per line; the ids are null and ``received_at`` is the batch
    start time. Files in any other format contain all the columns.
    """
    if file_format != "text":
        return reader.schema(FEED_MESSAGE).format(file_format).load(path)
    return reader.text(path).select(
        F.lit(None).cast("long").alias("message_id"),
        F.lit(None).cast("long").alias("config_id"),
        F.current_timestamp().alias("received_at"),
        "value",
    )
