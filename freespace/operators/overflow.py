"""Where drivers go when a car park is full: how free its neighbours are then, and at other times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freespace.functions.clock import utc_hour
from freespace.functions.measures import available_pct, integer_id
from freespace.operators.keyed import latest_by_aggregate
from freespace.operators.places import pairs_within
from freespace.operators.reports import located_only
from freespace.schemas import WRITE_ORDER

OVERFLOW_READING_COLUMNS = ["facility_id", "status", "available", "capacity", "full_level", "longitude", "latitude"]
_HOUR_US = 3_600_000_000


def numbered_readings(decoded: DataFrame) -> DataFrame:
    """Readings of car parks, which are integer facility ids, with the hour since 1970 they came in."""
    hour = F.floor(F.unix_micros("ingest_ts") / F.lit(_HOUR_US)).alias("hour")
    return decoded.select(*WRITE_ORDER, hour, integer_id("facility_id").alias("facility_id"), *OVERFLOW_READING_COLUMNS[1:]).where(F.col("facility_id").isNotNull())


def full_and_free_times(readings: DataFrame) -> DataFrame:
    """(facility_id, hour, since, until, is_full): when each car park was full and when not, hour by hour.

    Every hour begins with the last state before it, so hours are worked out apart from each other,
    however many readings a car park has. ``until`` is null at the end of an hour. Nothing is
    said of the time before the first reading that tells.
    """
    last_hour = readings.agg(F.max("hour")).first()[0]
    states = readings.where((F.col("status") > 0) & F.col("available").isNotNull() & F.col("full_level").isNotNull()).select(
        "facility_id", "hour", *WRITE_ORDER, (F.col("available") <= F.col("full_level")).alias("is_full"),
    )
    # One small row for each car park and hour with readings.
    following = F.coalesce(F.lead("hour").over(Window.partitionBy("facility_id").orderBy("hour")), F.lit(last_hour))
    carried = (
        latest_by_aggregate(states, ["facility_id", "hour"]).withColumn("_next", following).where("_next > hour")
        .withColumn("hour", F.explode(F.sequence(F.col("hour") + 1, F.col("_next"))))
        .withColumns({"ingest_ts": F.timestamp_micros(F.col("hour") * _HOUR_US), "ingest_partition": F.lit(-1), "ingest_seq": F.lit(-1).cast("long")})
    )
    in_hour = Window.partitionBy("facility_id", "hour").orderBy(*WRITE_ORDER)
    # Of readings at one time the last one holds; of equal states in a row the first tells since when.
    return (
        carried.select(*states.columns).unionByName(states)
        .withColumn("_later", F.lead("ingest_ts").over(in_hour)).where("_later is null or _later > ingest_ts")
        .withColumn("_before", F.lag("is_full").over(in_hour)).where("_before is null or _before != is_full")
        .select("facility_id", "hour", F.col("ingest_ts").alias("since"), F.lead("ingest_ts").over(in_hour).alias("until"), "is_full")
    )


def overflow_to_neighbours(readings: DataFrame, max_distance_m: float) -> DataFrame:
    """For each car park, neighbour and hour of day: the neighbour's mean percentage free while the car park was full, and while not.

    ``readings`` come from :func:`numbered_readings`, and are read several times. A neighbour lies within
    ``max_distance_m``, each car park standing where its last located reading says. Readings of a
    neighbour before the car park's first known state are left out.
    """
    places = latest_by_aggregate(located_only(readings), ["facility_id"]).select("facility_id", "latitude", "longitude")
    pairs = pairs_within(places, places, max_distance_m).select("facility_id", F.col("other.facility_id").alias("neighbour_id"))
    times = full_and_free_times(readings).join(pairs, "facility_id")
    pct = available_pct("available", "capacity")
    free = readings.where(F.col("status") > 0).select(F.col("facility_id").alias("neighbour_id"), "hour", "ingest_ts", pct.alias("pct")).where("pct is not null")
    meanwhile = (F.col("ingest_ts") >= F.col("since")) & (F.col("until").isNull() | (F.col("ingest_ts") < F.col("until")))
    return (
        free.join(times, ["neighbour_id", "hour"]).where(meanwhile)
        .groupBy("facility_id", "neighbour_id", utc_hour("ingest_ts").alias("hour_of_day"))
        .agg(
            F.count_if("is_full").alias("full_count"), F.count_if(~F.col("is_full")).alias("other_count"),
            F.avg(F.when(F.col("is_full"), F.col("pct"))).alias("full_pct"), F.avg(F.when(~F.col("is_full"), F.col("pct"))).alias("other_pct"),
        )
    )
