"""Run a reference query on DuckDB and compare a job's result against it."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeline.sources.tables import TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run ``query`` with the tables in the local ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as tuples."""
    return list(zip(*run_sql(query, data_dir).to_pydict().values()))


def find_differences(df: DataFrame, expected: pa.Table, limit: int = 5) -> list[str]:
    """Describe up to ``limit`` schema or row differences, ignoring row order."""
    actual = df.toArrow()
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return [f"columns {schemas[0]} instead of {schemas[1]}"]
    diffs = (
        []
        if len(actual) == len(expected)
        else [f"{len(actual)} rows, not {len(expected)}"]
    )
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if len(diffs) < limit and not all(map(_values_match, got, wanted)):
            diffs.append(f"{got} instead of {wanted}")
    return diffs


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _sorted_rows(table: pa.Table) -> Iterable[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return zip(*sorted_table.to_pydict().values())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
