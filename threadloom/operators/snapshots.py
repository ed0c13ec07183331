"""Latest (or first) snapshot per key of an embedded entity.

A hash aggregate of ``max(struct(order..., values...))`` picks the winner. It combines
map-side, so a hot key (one author on a third of the rows, or the null-id group) never
gathers its rows into one task, and the result is deterministic: ties on the ordering
columns fall through to the values themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    key: Column | str,
    order: list[Column | str],
    values: list[str],
    latest: bool = True,
    key_name: str | None = None,
) -> DataFrame:
    """One row per distinct ``key`` (null is one group) holding the winning ``values``.

    ``latest=True`` keeps the greatest ``order`` tuple, otherwise the smallest. Nulls in
    the ordering columns sort below every value.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    key_name = key_name or (key if isinstance(key, str) else "key")
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        *[F.col(v).alias(v) for v in values],
    )
    agg = F.max(packed) if latest else F.min(packed)
    picked = df.groupBy(key_col.alias("_key")).agg(agg.alias("_w"))
    return picked.select(F.col("_key").alias(key_name), *[F.col(f"_w.{v}").alias(v) for v in values if v != key_name])
