"""Exact arithmetic on prices and quantities, which every stage stores as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.functions.columns import ColumnOrName, column
from tapeline.schemas import AMOUNT, VOLUME

_SCALE_FACTOR = 10**AMOUNT.scale

# Plain decimal notation that fits AMOUNT; the lookahead requires a nonzero digit.
_POSITIVE_AMOUNT_PATTERN = r"\A(?=[0.]*+[1-9])[0-9]{1,10}+(?:\.[0-9]{1,8}+)?\z"


def is_valid_amount(text: ColumnOrName) -> Column:
    """Check whether ``text`` is a positive number without a sign, exponent or whitespace."""
    return column(text).rlike(_POSITIVE_AMOUNT_PATTERN)


def widen_for_sum(amount: ColumnOrName) -> Column:
    """Widen an amount so that sums can be re-aggregated without overflow or loss of scale."""
    return column(amount).cast("decimal(27,8)")


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum amounts without rounding; return 0 if all are null."""
    return F.coalesce(F.sum(column(amount).cast(VOLUME)), F.lit(0).cast(VOLUME))


def to_units(amount: ColumnOrName) -> Column:
    """Convert an amount to an integer count of its smallest unit, as ``decimal(38,0)``."""
    return (column(amount) * _SCALE_FACTOR).cast("decimal(38,0)")


def from_units(units: ColumnOrName) -> Column:
    """Invert :func:`to_units` for a single price or quantity."""
    return (column(units).cast("decimal(18,0)") / _SCALE_FACTOR).cast(AMOUNT)


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two amounts in integer units, so that equal fractions give the same double."""
    return to_units(dividend).cast("double") / to_units(divisor).cast("double")


def floor_quotient(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide non-negative integral decimals, for values that could overflow a long."""
    return ((dividend - dividend % divisor) / divisor).cast("decimal(38,0)")
