"""Seeded, partition-independent randomness.

Every random choice in the library (splits, folds, samples, shuffles, image
angles) is derived from the key of a row, never from `rand()` or task order, so
results are the same whatever the partitioning. The draw is the first 8 hex
digits of md5(salt || ':' || key) read as an unsigned 32-bit integer; the same
expression is easy to write in other SQL engines for checking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0
NULL_MARK = "\u0000"
FIELD_SEP = "\u0001"


def key_text(*cols) -> Column:
    """Text form of one or several key columns; nulls are marked so they never collide with text."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(NULL_MARK))
             for c in cols]
    if len(parts) == 1:
        return parts[0]
    return F.concat_ws(FIELD_SEP, *parts)


def hash32(salt, *cols) -> Column:
    """Unsigned 32-bit draw from md5(salt:key), as a bigint in [0, 2^32)."""
    salt_col = F.lit(str(salt)) if not isinstance(salt, Column) else salt.cast("string")
    digest = F.md5(F.concat(salt_col, F.lit(":"), key_text(*cols)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_hash(salt, *cols) -> Column:
    """Uniform draw in [0, 1) from md5(salt:key)."""
    return hash32(salt, *cols) / F.lit(TWO_POW_32)
