"""Seeded, partition-independent hashes.

``H(s)`` is the integer value of the first 15 hex digits of the MD5 of the
UTF-8 string ``s``: a 60-bit non-negative integer that fits a ``bigint``.
Keys are strings such as ``'42:row:<line_id>'``; because the value depends
only on the string, draws and permutations do not depend on partitioning or
on the order in which rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: 2**60, the exclusive upper bound of ``H``.
HASH_RANGE = float(1 << 60)


def hash_key(*parts) -> Column:
    """Join literal and column parts with ':' into one key string."""
    cols = []
    for i, part in enumerate(parts):
        if i:
            cols.append(F.lit(":"))
        cols.append(part.cast("string") if isinstance(part, Column) else F.lit(str(part)))
    return F.concat(*cols)


def md5_prefix_int(key: Column) -> Column:
    """``H`` of a string column as a bigint."""
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


def seeded_hash(*parts) -> Column:
    """``H('<p0>:<p1>:...')`` for literal and column parts."""
    return md5_prefix_int(hash_key(*parts))


def seeded_hash_sql(key_sql: str) -> str:
    """SQL text of ``H`` for an SQL string expression (for use inside lambdas)."""
    return f"cast(conv(substr(md5({key_sql}), 1, 15), 16, 10) as bigint)"
