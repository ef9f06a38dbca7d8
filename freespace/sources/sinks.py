"""Writers: message folders or topics, the partitioned archive, keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from freespace.operators.live import cluster_by_key
from freespace.operators.rollup import merge_rollup
from freespace.schemas import ROLLUP_COLUMNS, SLOT_COLUMNS
from freespace.sources.batches import holds_batches
from freespace.sources.files import path_exists, read_rollup


def write_archive(df: DataFrame, path: str, partition_by: Sequence[str] = SLOT_COLUMNS, mode: str = "append") -> None:
    """Append rows to the archive in folders by hour, then day.

    Rows are rebalanced on the folder columns first, so each folder gets few
    files; adaptive execution splits a folder that holds too many rows over
    several tasks instead of sending it to one. An archive that streams write to is refused,
    since its readers wouldn't see these rows; see ``tables.append_archive``.
    """
    if path_exists(df.sparkSession, f"{path}/_spark_metadata") or holds_batches(df.sparkSession, path):
        raise ValueError(f"{path} is written by streams: append to it in batches")
    df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)


def publishing_target(path: str | None = None, topic: str | None = None, **kafka_options: str) -> tuple[str, dict[str, str]]:
    """Format and options that publish messages to a Kafka topic, or else to a message folder, in batch and as a stream.

    ``kafka_options`` such as ``kafka.bootstrap.servers`` pass through to Spark's connector.
    """
    if topic is not None:
        return "kafka", {"topic": topic, **kafka_options}
    if path is None:
        raise ValueError("publishing needs a topic or a path")
    return "parquet", {"path": path}


def publish_messages(df: DataFrame, path: str | None = None, topic: str | None = None, **kafka_options: str) -> None:
    """Publish messages without a key: to a Kafka topic, or appended to a message folder.

    ``df`` must hold a binary ``value``, which is all that a topic takes; it sets the rest itself.
    """
    form, options = publishing_target(path, topic, **kafka_options)
    rows = df.select("value") if topic is not None else df
    rows.write.mode("append").format(form).options(**options).save()


def write_clustered(df: DataFrame, path: str, group: list[str], order: list[str]) -> None:
    """Write rows with each group together, ascending by ``order`` within files."""
    cluster_by_key(df, group, order).write.mode("overwrite").parquet(path)


def upsert_rollup(fresh: DataFrame, path: str) -> DataFrame:
    """Upsert rollup rows into the serving table at ``path``, by key.

    The table is partitioned by day of month. Only the days the fresh rows
    touch are rewritten (dynamic partition overwrite); within them, stored
    keys absent from ``fresh`` are kept. The merged rows are checkpointed
    first, so the table is never read and overwritten by the same job.
    Returns the merged rows of the touched days.
    """
    fresh = fresh.select(*ROLLUP_COLUMNS)
    spark = fresh.sparkSession
    if path_exists(spark, path):
        # Read three times below; without this each read would aggregate the archive again.
        fresh = fresh.checkpoint(eager=True)
        days = fresh.select("day_of_month").distinct()
        stored = read_rollup(spark, path).join(days, "day_of_month", "left_semi")
        merged = merge_rollup(stored, fresh).checkpoint(eager=True)
    else:
        merged = fresh
    (
        merged.repartition("day_of_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day_of_month")
        .parquet(path)
    )
    return merged


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Print the schema and ``n`` rows; return those rows (any ``n`` of them)."""
    rows = df.limit(n)
    df.printSchema()
    rows.show(n, truncate=False)
    return rows
