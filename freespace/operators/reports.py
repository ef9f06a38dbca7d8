"""Report data served from the rollup (serving) table: profiles and map points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freespace.functions.measures import marker_label, round_half_even

HOURS_PER_DAY = 24


def hourly_profile(rollup: DataFrame, name: str, day: int) -> DataFrame:
    """One facility's means through the hours of one day, ascending by hour.

    The name matches exactly (case and spaces matter). Missing hours are not
    filled and null means are kept.
    """
    return (
        rollup.where((F.col("facility_name") == F.lit(name)) & (F.col("day_of_month") == F.lit(day)))
        .select("hour_of_day", "avg_availability")
        .orderBy("hour_of_day")
    )


def slot_means(rollup: DataFrame, day: int, hour: int) -> DataFrame:
    """All stored means of one slot, located or not."""
    return rollup.where(
        (F.col("day_of_month") == F.lit(day)) & (F.col("hour_of_day") == F.lit(hour))
    ).select("facility_id", "facility_name", "latitude", "longitude", "avg_availability")


def located_only(df: DataFrame) -> DataFrame:
    """Rows that have both coordinates."""
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def rounded_means(rollup: DataFrame) -> DataFrame:
    """Every stored mean with whole-number free spaces, halves to even."""
    return rollup.select(
        "hour_of_day", "day_of_month", "facility_id", "avg_availability",
        round_half_even("avg_availability").alias("availability"),
    )


def _points(rollup: DataFrame) -> DataFrame:
    spaces = round_half_even("avg_availability")
    return located_only(rollup).select(
        "hour_of_day", "day_of_month", "facility_id", "facility_name", "latitude", "longitude",
        spaces.alias("availability"),
        marker_label("facility_name", "hour_of_day", spaces).alias("label"),
    )


def map_points(rollup: DataFrame, day: int, hour: int) -> DataFrame:
    """Located facilities of one slot, with rounded means and a marker label."""
    slot = rollup.where((F.col("day_of_month") == F.lit(day)) & (F.col("hour_of_day") == F.lit(hour)))
    return _points(slot).select("facility_name", "latitude", "longitude", "availability", "label")


def map_points_all_slots(rollup: DataFrame) -> DataFrame:
    """Map points for every slot at once, each row carrying its slot and id."""
    return _points(rollup)


def hourly_profile_grid(rollup: DataFrame) -> DataFrame:
    """Per facility and day, the 24 hourly means as one array (index = hour).

    Built with 24 conditional aggregates, so the aggregation buffer has a
    fixed size and is combined map-side; no per-group list is collected.
    """
    hour = F.col("hour_of_day")
    slots = [F.max(F.when(hour == F.lit(h), F.col("avg_availability"))).alias(f"_h{h}") for h in range(HOURS_PER_DAY)]
    grid = rollup.groupBy("facility_id", "day_of_month").agg(
        F.max_by("facility_name", "hour_of_day").alias("facility_name"),
        F.count(F.lit(1)).cast("int").alias("hours_present"),
        *slots,
    )
    return grid.select(
        "facility_id", "day_of_month", "facility_name", "hours_present",
        F.array(*[F.col(f"_h{h}") for h in range(HOURS_PER_DAY)]).alias("hourly_means"),
    )
