"""Ids in half the room, for joins and groupings that have to shuffle them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longer than the 16 bytes of a packed id once it is appended, so that other text never equals one.
_TAIL = 17


def packed(text: Column) -> Column:
    """16 bytes for an id of 32 lower-case hex digits, longer ones for any other text; equal only for equal text."""
    other = F.concat(text.cast("binary"), F.unhex(F.lit("00" * _TAIL)))
    return F.when(text.rlike("\\A[0-9a-f]{32}\\z"), F.unhex(text)).otherwise(other)


def unpacked(value: Column) -> Column:
    """The text that :func:`packed` was given."""
    other = F.substring(value, F.lit(1), F.octet_length(value) - _TAIL).cast("string")
    return F.when(F.octet_length(value) == 16, F.lower(F.hex(value))).otherwise(other)
