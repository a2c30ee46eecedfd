"""Integer sets stored as bitmaps, with one 64-bit mask per block of 64 values.

Ids and offsets are dense, so grouping them by block reduces shuffle size by up to 64x, and
duplicates take no extra space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.functions.columns import ColumnOrName, column

BLOCK_SIZE = 64


def bitmap_block_start(value: ColumnOrName) -> Column:
    """Return the start of the block containing ``value``, aliased as ``block``."""
    return column(value).bitwiseAND(-BLOCK_SIZE).alias("block")


def bitmask_agg(value: ColumnOrName, alias: str = "mask") -> Column:
    """Aggregate the values in one block into a bitmask, ignoring nulls."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _place(value))
    return F.bit_or(F.coalesce(bit, F.lit(0))).alias(alias)


def holds(mask: ColumnOrName, value: ColumnOrName) -> Column:
    """Check whether the bit for ``value`` is set in its block's ``mask``; false for a null mask."""
    return F.getbit(mask, _place(value)).eqNullSafe(1)


def set_bit_positions(mask: ColumnOrName) -> Column:
    """Return the positions of the set bits in ``mask``, in ascending order."""
    positions = F.sequence(F.lit(0), F.lit(BLOCK_SIZE - 1))
    return F.filter(positions, lambda position: F.getbit(mask, position) == 1)


def _place(value: ColumnOrName) -> Column:
    return column(value).bitwiseAND(BLOCK_SIZE - 1).cast("int")
