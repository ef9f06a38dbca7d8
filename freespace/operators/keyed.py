"""Last-write-wins selection over keyed rows.

A keyed store that upserts replaces a key's whole row with the latest write.
Reproducing that on Spark means keeping, per key, the row with the greatest
write order: ``(ingest_ts, ingest_partition, ingest_seq)`` by default.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freespace.schemas import WRITE_ORDER


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str] = WRITE_ORDER) -> DataFrame:
    """One row per key: the row with the greatest ``order``, nulls included.

    Meant for fine-grained keys (a facility and a minute, a slot and a
    facility). Spark plans the ``row_number() == 1`` filter with a partial
    group limit before the shuffle, so duplicates are trimmed map-side.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_by_aggregate(df: DataFrame, key: Sequence[str], order: Sequence[str] = WRITE_ORDER) -> DataFrame:
    """As :func:`latest_per_key`, as an aggregate with a map-side partial step.

    Meant for coarse keys (one facility), where a single key may hold a large
    share of all rows: each task reduces its rows to one per key before the
    shuffle, so no task ever sees a whole hot key.
    """
    rest = [c for c in df.columns if c not in key]
    best = F.max_by(F.struct(*rest), F.struct(*order)).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, "_best.*").select(*df.columns)
