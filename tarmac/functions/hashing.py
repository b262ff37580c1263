"""Deterministic, partitioning-independent row assignment.

Random splits that depend on partition layout (``randomSplit``) change when
the data is re-read with another split size.  Here a row's side or fold is a
function of its identity and a seed only: the first 8 hex digits of the MD5
of ``"<salt>:<id parts joined by ':'>"``, read as an unsigned number, modulo
the number of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(salt: str, parts: list[Column], buckets: int) -> Column:
    """Bucket in ``[0, buckets)`` from the MD5 of ``salt:part1:part2...``."""
    text = F.concat_ws(":", F.lit(salt), *[p.cast("string") for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
