"""Stretches of time in which a car park was full, kept up to date as readings arrive in any order.

The readings of a facility are summarised by the hour: each unbroken run of full readings, and the
first reading after it that isn't full. A late reading changes the pieces of its own hour only.
Stretches are put together from the pieces, which are far fewer than the readings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freespace.functions.clock import MICROS_PER_HOUR, utc_date
from freespace.schemas import WRITE_ORDER

#: The reading columns that tell whether a car park is full.
FULLNESS_COLUMNS = ["facility_id", "status", "available", "full_level"]

FULLNESS_SCHEMA = T.StructType([
    T.StructField("facility_id", T.StringType()), T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("ingest_partition", T.IntegerType()), T.StructField("ingest_seq", T.LongType()),
    T.StructField("is_full", T.BooleanType()), T.StructField("available", T.IntegerType()),
    T.StructField("hour", T.LongType()), T.StructField("reading_date", T.DateType()),
])

#: ``free_before`` counts the hour's readings that aren't full before a piece, ``free_readings`` all of them.
PIECE_SCHEMA = T.StructType([
    T.StructField("facility_id", T.StringType()), T.StructField("hour", T.LongType()), T.StructField("free_readings", T.LongType()),
    T.StructField("free_before", T.LongType()), T.StructField("started_at", T.TimestampType()), T.StructField("ended_at", T.TimestampType()),
    T.StructField("reading_count", T.LongType()), T.StructField("least_available", T.IntegerType()),
])


def fullness(decoded: DataFrame) -> DataFrame:
    """Active readings that say how full a car park is: full when ``available`` is at most ``full_level``.

    Readings without a facility id, a free-space count or a full level say nothing and are left out.
    """
    known = F.col("facility_id").isNotNull() & F.col("available").isNotNull() & F.col("full_level").isNotNull()
    return decoded.where((F.col("status") > 0) & known).select(
        "facility_id", *WRITE_ORDER, (F.col("available") <= F.col("full_level")).alias("is_full"), "available",
        F.floor(F.unix_micros("ingest_ts") / F.lit(MICROS_PER_HOUR)).cast("long").alias("hour"), utc_date("ingest_ts").alias("reading_date"),
    )


def hourly_pieces(readings: DataFrame) -> DataFrame:
    """The runs of full readings within every facility's hours, and the readings that end them.

    A reading that ends a run, or is the first of its hour, is a piece with a reading count of 0.
    """
    hour = Window.partitionBy("facility_id", "hour")
    ordered = hour.orderBy(*WRITE_ORDER)
    free = (~F.col("is_full")).cast("long")
    placed = readings.select(
        "*", (F.sum(free).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - free).alias("free_before"),
        F.sum(free).over(hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("free_readings"),
        F.lag("is_full", 1, True).over(ordered).alias("_follows_full"),
    )
    return placed.where(F.col("is_full") | F.col("_follows_full")).groupBy("facility_id", "hour", "free_readings", "free_before", "is_full").agg(
        F.min("ingest_ts").alias("started_at"), F.max("ingest_ts").alias("ended_at"),
        F.count_if("is_full").alias("reading_count"), F.min(F.when(F.col("is_full"), F.col("available"))).alias("least_available"),
    ).select(*PIECE_SCHEMA.names)


def full_periods(pieces: DataFrame) -> DataFrame:
    """Every longest run of consecutive full readings of a facility, from the pieces of its hours.

    Pieces belong together when equally many readings that aren't full came before them. The next such
    reading tells when spaces were free again; it is missing while the car park is still full.
    """
    earlier = Window.partitionBy("facility_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = pieces.groupBy("facility_id", "hour").agg(F.max("free_readings").alias("_free")).select(
        "facility_id", "hour", F.coalesce(F.sum("_free").over(earlier), F.lit(0)).alias("_before")
    )
    placed = pieces.join(hours, ["facility_id", "hour"]).withColumn("_run", F.col("_before") + F.col("free_before"))
    ends = placed.where("reading_count = 0").select("facility_id", "_run", F.col("started_at").alias("free_again_at"))
    runs = placed.where("reading_count > 0").groupBy("facility_id", "_run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("reading_count").alias("reading_count"), F.min("least_available").alias("least_available"),
    )
    return runs.join(ends, ["facility_id", "_run"], "left").drop("_run")
