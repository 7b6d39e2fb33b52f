"""Keyed uniform draws.

``u(salt, key)`` is the first 13 hex digits of ``md5(salt || ':' || key)``
read as an integer and divided by 2^52.  Unlike ``rand(seed)`` it depends
only on the key, never on partitioning or row order, so a split or a trial
is the same however the job is cut, and SQL engines can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def keyed_uniform(salt: str | Column, key: Column) -> Column:
    """Uniform value in [0, 1) determined by ``salt`` and ``key``."""
    salt_col = salt if isinstance(salt, Column) else F.lit(salt)
    digest = F.md5(F.concat(salt_col, F.lit(":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / F.lit(TWO_POW_52)
