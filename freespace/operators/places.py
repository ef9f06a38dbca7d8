"""Car parks on the map: which others lie within walking distance and have spaces free."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freespace.functions.measures import integer_id
from freespace.operators.keyed import latest_by_aggregate
from freespace.operators.reports import located_only

EARTH_RADIUS_M = 6_371_000.0


def current_readings(decoded: DataFrame) -> DataFrame:
    """Each car park's latest reading. A car park is an integer facility id, so '001' and '1' are one."""
    numbered = decoded.withColumn("facility_id", integer_id("facility_id")).where(F.col("facility_id").isNotNull())
    return latest_by_aggregate(numbered, ["facility_id"])


def distance_m(latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column) -> Column:
    """Great-circle distance on a sphere, by the haversine formula, which is exact for short distances too."""
    a, b = F.radians(latitude_a), F.radians(latitude_b)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(longitude_b - longitude_a) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cells(side_m: float) -> list[Column]:
    """The cube of space, ``side_m`` wide, that a position on the sphere lies in."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)]
    return [F.floor(axis * F.lit(EARTH_RADIUS_M / side_m)) for axis in axes]


def pairs_within(places: DataFrame, others: DataFrame, max_distance_m: float) -> DataFrame:
    """Pairs (facility_id, other columns of ``others`` as ``other``, distance_m) of different facilities at most so far apart.

    Both frames have facility_id, latitude and longitude. Places meet by cubes of space as wide as the
    distance: two points so close lie in the same cube or in neighbouring ones, also
    across the date line and at the poles.
    """
    side = max(max_distance_m, 1.0)
    near = F.array(*(F.lit(step) for step in (-1, 0, 1)))
    spread = located_only(others).select(F.struct(*others.columns).alias("other"), *(c.alias(f"_{n}") for n, c in zip("xyz", _cells(side))))
    for axis in ("_x", "_y", "_z"):
        spread = spread.withColumn("_step", F.explode(near)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    here = located_only(places).select("facility_id", "latitude", "longitude", *(c.alias(f"_{n}") for n, c in zip("xyz", _cells(side))))
    apart = distance_m(F.col("latitude"), F.col("longitude"), F.col("other.latitude"), F.col("other.longitude"))
    return (
        here.join(spread, ["_x", "_y", "_z"]).where(F.col("facility_id") != F.col("other.facility_id"))
        .select("facility_id", "other", apart.alias("distance_m")).where(F.col("distance_m") <= max_distance_m)
    )


def nearby_alternatives(decoded: DataFrame, max_distance_m: float) -> DataFrame:
    """For every located car park, the open ones within ``max_distance_m`` that have spaces free now, nearest first.

    A car park has spaces free when its latest reading is active and ``available`` is above
    ``full_level``. Equally near ones come in the order of their ids.
    """
    current = current_readings(decoded)
    pairs = pairs_within(current, current.where((F.col("status") > 0) & (F.col("available") > F.col("full_level"))), max_distance_m)
    place = F.row_number().over(Window.partitionBy("facility_id").orderBy("distance_m", "other.facility_id"))
    return pairs.select(
        "facility_id", F.col("other.facility_id").alias("alternative_id"), place.alias("place"), "distance_m",
        F.col("other.facility_name").alias("alternative_name"), F.col("other.available").alias("available"), F.col("other.ingest_ts").alias("read_at"),
    )


def free_spaces_by_hour(decoded: DataFrame) -> DataFrame:
    """Free spaces of all car parks together at every full hour (UTC), each by its last reading before the hour.

    Only changes are added up: a car park counts in the hours in which it reported, by how much its state
    differs from the one before. A running sum over the hours then carries every state forward, hours without readings
    included.
    """
    micros = 3_600_000_000
    hour_end = (F.floor(F.unix_micros("ingest_ts") / F.lit(micros)) + 1).alias("hour")
    numbered = decoded.select(integer_id("facility_id").alias("facility_id"), "ingest_ts", "ingest_partition", "ingest_seq", "status", "available", "capacity", hour_end)
    last = latest_by_aggregate(numbered.where(F.col("facility_id").isNotNull()), ["facility_id", "hour"])
    is_open = F.coalesce(F.col("status") > 0, F.lit(False))
    state = {
        "known_count": F.lit(1), "open_count": F.when(is_open, 1).otherwise(0),
        "free_spaces": F.when(is_open, F.greatest("available", F.lit(0))).otherwise(0),
        "capacity": F.when(is_open, F.coalesce("capacity", F.lit(0))).otherwise(0),
    }
    states = last.select("facility_id", "hour", *(value.cast("long").alias(name) for name, value in state.items()))
    before = Window.partitionBy("facility_id").orderBy("hour")
    changes = states.select("hour", *((F.col(n) - F.lag(n, 1, 0).over(before)).alias(n) for n in state)).groupBy("hour").agg(*(F.sum(n).alias(n) for n in state))
    hours = changes.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("hour"))
    # One small row for each hour of the feed's history.
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.join(changes, "hour", "left").select(
        F.timestamp_micros(F.col("hour") * micros).alias("hour_end"), *(F.sum(F.coalesce(n, F.lit(0))).over(so_far).alias(n) for n in state)
    )
