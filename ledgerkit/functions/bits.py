"""Bitsets of small integers, stored in a single long.

Unlike `collect_set` or a distinct count, they aggregate in constant space with a single shuffle, and are
supported in streaming queries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BIT_SET_SIZE = 64


def bit_set(bit_index: Column) -> Column:
    """Aggregate `bit_index` values into a bitset. Values must be ints in `[0, BIT_SET_SIZE)`."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))


def has_bit(bits: Column | str, bit_index: Column) -> Column:
    """Return whether `bit_index` is set in a `bit_set` result."""
    return F.bit_get(bits, bit_index) == 1
