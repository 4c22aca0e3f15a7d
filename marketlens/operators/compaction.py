"""Latest row per key: the merge a replacing landing store performs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ids import compact_id, id_text, text_ids

ARRIVAL_ORDER = ("msg_ts", "msg_partition", "msg_offset")


def latest_by_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Keep, per key, the row greatest by ``order``; rows with a NULL key are dropped.

    Planned as a grouped ``max`` over a struct that leads with the ordering
    columns, so it combines map-side: a key holding a large share of the rows
    is reduced inside every input task before the shuffle. Rows equal in the
    ordering columns are the same message stored twice, so the choice among
    them does not matter. Idempotent and independent of row order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*order, *rest)).alias("_latest")
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    ids = text_ids(df)  # short while they are shuffled
    present = present.withColumns({c: compact_id(c) for c in ids})
    picked = present.groupBy(*keys).agg(winner)
    latest = picked.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c)
                             for c in df.columns])
    return latest.withColumns({c: id_text(c) for c in ids})
