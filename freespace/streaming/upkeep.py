"""Upkeep of the tables that streams write: merge their small files in place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freespace.sources import tables
from freespace.streaming import jobs as streams

#: For each kind of table, how to read it and how to merge its batches.
TABLES = {
    "archive": (tables.read_archive, tables.compact_archive),
    "live": (tables.read_live, tables.compact_live),
    "hourly_means": (streams.read_hourly_means, streams.compact_hourly_means),
    "status": (streams.read_latest_status, streams.compact_latest_status),
}


def compact_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Merge the small batches of the tables at ``paths`` (kind of table to folder) where they stand, and report on each.

    Streams and readers go on meanwhile. The files that were merged stay for readers that have begun;
    ``batches.superseded_folders`` lists them, to be removed by whoever runs the store.
    """
    report = []
    for name, path in paths.items():
        read, compact = TABLES[name]
        before = len(read(spark, path).inputFiles())
        compact(spark, path)
        after = read(spark, path)
        counts = after.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("facility_id").alias("facilities")).first()
        report.append((name, counts.rows, counts.facilities, before, len(after.inputFiles())))
    return spark.createDataFrame(report, "table_name string, row_count bigint, facility_count bigint, files_before bigint, files_after bigint")
