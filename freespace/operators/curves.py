"""Even time series: a car park's free spaces at every five-minute mark, one day in a row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freespace.functions.clock import MICROS_PER_DAY, MICROS_PER_MINUTE, utc_date
from freespace.functions.measures import integer_id
from freespace.schemas import WRITE_ORDER

MARK_US = 5 * MICROS_PER_MINUTE
MARKS_PER_DAY = MICROS_PER_DAY // MARK_US
#: A reading stands for the marks of the next quarter of an hour, unless a later one replaces it.
VALID_US = 15 * MICROS_PER_MINUTE


def five_minute_curves(readings: DataFrame) -> DataFrame:
    """Each car park's ``availability`` at the 288 five-minute marks of every UTC date from its first reading to its last.

    A car park is an integer facility id. A mark takes the latest reading at or before it, null if that is over 15 minutes
    old or has no value. Every reading is offered to the few marks it may stand for, and the latest
    wins in an aggregate, so that no car park's history is put in order. At equal write order, the row
    with the greater ``precedence`` wins.
    """
    numbered = readings.select(
        integer_id("facility_id").alias("facility_id"), "availability", F.struct(*WRITE_ORDER, "precedence").alias("_order"),
        F.unix_micros("ingest_ts").alias("_at"), utc_date("ingest_ts").alias("_date"),
    ).where(F.col("facility_id").isNotNull())
    first, last = F.ceil(F.col("_at") / MARK_US), F.floor((F.col("_at") + VALID_US) / MARK_US)
    marks = (
        numbered.select("facility_id", "availability", "_order", F.explode(F.sequence(first, last)).alias("_mark"))
        .groupBy("facility_id", "_mark").agg(F.max_by("availability", "_order").alias("_value"))
    )
    date = F.date_from_unix_date(F.floor(F.col("_mark") / MARKS_PER_DAY).cast("int")).alias("reading_date")
    place = F.pmod(F.col("_mark"), F.lit(MARKS_PER_DAY)).cast("int")
    known = marks.where(F.col("_value").isNotNull()).groupBy("facility_id", date).agg(F.map_from_entries(F.collect_list(F.struct(place, "_value"))).alias("_values"))
    days = numbered.groupBy("facility_id").agg(F.min("_date").alias("_first"), F.max("_date").alias("_last")).select(
        "facility_id", F.explode(F.sequence("_first", "_last")).alias("reading_date"))
    return days.join(known, ["facility_id", "reading_date"], "left").select(
        "facility_id", "reading_date", F.coalesce(F.cardinality("_values"), F.lit(0)).alias("known_count"),
        F.transform(F.sequence(F.lit(0), F.lit(MARKS_PER_DAY - 1)), lambda n: F.try_element_at("_values", n)).alias("free_spaces"),
    )
