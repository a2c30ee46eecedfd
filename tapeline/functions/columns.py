"""General helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, which would parse each message dozens of times. Filters on the output of
    a generator are not pushed down.
    """
    return F.explode(F.array(expr))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals exactly and truncate the result to a long."""
    return F.call_function("div", dividend, F.lit(divisor))
