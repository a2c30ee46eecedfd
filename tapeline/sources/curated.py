"""The curated table: trades partitioned by symbol and month, each file sorted by trade time."""

import re
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tapeline.functions.bitmaps import bitmap_block_start, bitmask_agg
from tapeline.functions.folders import (
    DEFAULT_PARTITION,
    LONG_VALUE_PREFIX,
    escape_partition_value,
    shorten_partition_value,
)
from tapeline.functions.times import utc_month
from tapeline.schemas import CURATED
from tapeline.sources.folder import FULL_NAME, ParquetFolder, WriteResult

PARTITION_COLUMNS = ("symbol", "trade_month")

# Spark reads two partition values back as null: the empty string and the default partition name.
# These symbols, and any that already start with the escape prefix, are stored with the prefix.
_ESCAPE_PREFIX = "~"
_UNESCAPE_SQL = f"if(startswith({{0}}, '{_ESCAPE_PREFIX}'), substr({{0}}, 2), {{0}})"


class CuratedTable:
    """The curated table stored at ``path``.

    Given a ``name`` of the form ``database.table``, it is also registered in the session catalog:
    ``<name>_stored`` is the table with symbols as stored in partition paths, and ``name`` is a view
    with the original symbols. Objects are created only if missing, so existing data is unaffected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        schema: StructType = CURATED,
    ) -> None:
        self._spark = spark
        stored_schema = StructType(
            [*schema.toNullable(), StructField("trade_month", IntegerType())]
        )
        self._folder = ParquetFolder(
            spark,
            path,
            stored_schema,
            PARTITION_COLUMNS,
            sort_by=("trade_time", "agg_trade_id"),
        )
        self.path = self._folder.path
        self.name = name
        self._stored_name = f"{name}_stored"
        if name:
            self._create_in_catalog()

    def append(self, rows: DataFrame, write_id: str | None = None) -> WriteResult:
        """Append curated ``rows``, idempotently per ``write_id``. Trades are not deduplicated."""
        return self._announce(self._folder.append(_to_storage_format(rows), write_id))

    def replace(self, rows: DataFrame, old_files: Sequence[str]) -> WriteResult:
        """Replace ``old_files`` with ``rows``. Select the files after :meth:`finish_rewrites`."""
        return self._announce(self._folder.replace(_to_storage_format(rows), old_files))

    def replace_all(self, rows: DataFrame) -> WriteResult:
        """Overwrite the table with ``rows``."""
        return self._announce(self._folder.replace_all(_to_storage_format(rows)))

    def finish_rewrites(self) -> None:
        """Complete any rewrite that was interrupted."""
        if self._folder.finish_rewrites() and self.name:
            self._spark.catalog.recoverPartitions(self._stored_name)

    def inventory(self) -> DataFrame:
        """List each ``file`` with its symbol, month and ``file_bytes``."""
        return _unescape_symbols(self._folder.inventory())

    def read(
        self, files: Sequence[str] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the table or only ``files``. Symbol and ``trade_month`` filters prune partitions."""
        return _unescape_symbols(self._folder.read(files, with_file))

    def id_blocks(self) -> DataFrame:
        """Compute the trade id bitmask and row count per symbol, id ``block`` and ``file``."""
        blocks = self.read(with_file=True).groupBy(
            "symbol", bitmap_block_start("agg_trade_id"), "file"
        )
        return blocks.agg(bitmask_agg("agg_trade_id"), F.count("*").alias("rows"))

    def stream(self) -> DataFrame:
        """Stream the table, processing each file once. Rewritten files are treated as new."""
        return _unescape_symbols(self._folder.stream())

    def read_range(self, symbol: str, start: datetime, end: datetime) -> DataFrame:
        """Read a symbol's trades in ``[start, end)``, scanning only the matching partitions."""
        escaped_symbol = _escape_symbol(F.lit(symbol))
        partition_values = (
            self._spark.range(1)
            .select(
                escape_partition_value(escaped_symbol),
                shorten_partition_value(escaped_symbol),
            )
            .first()
        )
        rows = _unescape_symbols(self._folder.read_partitions(partition_values)).filter(
            F.col("symbol") == symbol
        )
        lower = F.lit(start)
        upper = F.lit(end - timedelta(microseconds=1))
        in_months = F.col("trade_month").between(utc_month(lower), utc_month(upper))
        return rows.filter(in_months & F.col("trade_time").between(lower, upper)).drop(
            "trade_month"
        )

    def _create_in_catalog(self) -> None:
        if self._spark.catalog.tableExists(self.name):
            return
        self._spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :home",
            {
                "database": self.name.rpartition(".")[0],
                "home": self.path.rpartition("/")[0],
            },
        )
        table = _quote_identifier(self._stored_name)
        columns = self._folder.stored_schema.toDDL()
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) "
            f"USING parquet PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION :path",
            {"path": self.path},
        )
        self._spark.catalog.recoverPartitions(self._stored_name)
        other_columns = ", ".join(
            _quote_identifier(name)
            for name in self._folder.schema.names
            if name != "symbol"
        )
        view_query = " UNION ALL ".join(
            f"SELECT {_UNESCAPE_SQL.format(symbol_expr)} AS symbol, {other_columns} FROM {table} "
            f"WHERE startswith(symbol, '{LONG_VALUE_PREFIX}') = {is_shortened}"
            for symbol_expr, is_shortened in (
                ("symbol", False),
                (f"coalesce({FULL_NAME}, symbol)", True),
            )
        )
        self._spark.sql(
            f"CREATE VIEW IF NOT EXISTS {_quote_identifier(self.name)} AS {view_query}"
        )

    def _announce(self, result: WriteResult) -> WriteResult:
        """Register any new partitions in the catalog and refresh the table's file listing."""
        if not self.name:
            return result
        if result.resumed:
            self._spark.catalog.recoverPartitions(self._stored_name)
        elif partitions := list(self._new_partitions(result.paths)):
            clause = "PARTITION (symbol = {}, trade_month = {}) LOCATION {}"
            clauses = " ".join(
                clause.format(*map(_literal, partition)) for partition in partitions
            )
            self._spark.sql(
                f"ALTER TABLE {_quote_identifier(self._stored_name)} ADD IF NOT EXISTS {clauses}"
            )
        self._spark.catalog.refreshTable(self._stored_name)
        return result

    def _new_partitions(self, paths: Sequence[str]) -> Iterator[tuple[str, str, str]]:
        """Yield the symbol, month and location of each partition at or under the new ``paths``."""
        for path in paths:
            levels = [
                level.partition("=")[2]
                for level in path[len(self.path) + 1 :].split("/")
            ]
            if len(levels) == 1:
                months = self._folder.storage.children(path)
                yield from self._new_partitions([f"{path}/{month}" for month in months])
            elif len(levels) == 2:
                yield unquote(levels[0]), levels[1], path


def _literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'"
        + re.sub(r"[\x00-\x1F'\\$]", lambda match: f"\\u{ord(match[0]):04x}", text)
        + "'"
    )


def _quote_identifier(name: str) -> str:
    return ".".join(
        f"`{part.strip('`').replace('`', '``')}`" for part in name.split(".")
    )


def _to_storage_format(rows: DataFrame) -> DataFrame:
    month = utc_month("trade_time")
    return rows.withColumns(
        {"symbol": _escape_symbol(F.col("symbol")), "trade_month": month}
    )


def _escape_symbol(symbol: Column) -> Column:
    needs_escape = symbol.isin("", DEFAULT_PARTITION) | symbol.startswith(
        _ESCAPE_PREFIX
    )
    return F.when(needs_escape, F.concat(F.lit(_ESCAPE_PREFIX), symbol)).otherwise(
        symbol
    )


def _unescape_symbols(df: DataFrame) -> DataFrame:
    return df.withColumn("symbol", F.expr(_UNESCAPE_SQL.format("symbol")))
