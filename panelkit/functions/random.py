"""Repeatable uniform numbers that do not depend on partitioning.

``rand(seed)`` changes with the number and order of partitions.  Here a
uniform in (0, 1) is derived from the first 8 hex digits of
``md5(seed | purpose | key)``: ``(n + 0.5) / 2**32``.  Any engine that has
MD5 can recompute it, so random draws can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_uniform(seed: int, purpose: str, *keys) -> Column:
    parts = [F.lit(str(seed)), F.lit(purpose)] + [
        F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit("\u0000")) for k in keys
    ]
    digest = F.md5(F.concat_ws("|", *parts))
    n = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (n + F.lit(0.5)) / F.lit(4294967296.0)
