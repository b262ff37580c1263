"""Joining a fact table to a small fitted table (statistics, dictionaries).

A broadcast join never shuffles the large side, which also sidesteps hot
keys (one airport or file holding a large share of rows).  It is only safe
when the small side is proven small, so its row count is checked first;
beyond the bound the join is left to the planner, where adaptive execution
splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | Column,
               how: str = "left", max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
               bound: int | None = None) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` when it has at most
    ``max_rows`` rows.

    ``bound`` is a row limit known without running anything (for example one
    row per column of a schema); otherwise ``small`` is counted, so it should be
    cheap to count (checkpointed)."""
    n = bound if bound is not None else small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on=on if isinstance(on, Column) else list(on), how=how)
