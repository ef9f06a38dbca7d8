"""Distribution and forecast of free spaces per facility."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freespace.functions.clock import MICROS_PER_HOUR, utc_date, utc_hour
from freespace.schemas import WRITE_ORDER

# percentile_approx keeps ranks within reading_count / accuracy of the exact
# rank; 10,000 keeps them well inside 1%.
PERCENTILE_ACCURACY = 10_000


def availability_percentiles(archive: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of free spaces per facility and hour.

    Sketch-based, so each task summarises its rows before the shuffle and a
    facility with a large share of the archive costs no single task more
    than its sketch.
    """
    values = archive.where(F.col("facility_id").isNotNull() & F.col("availability").isNotNull())
    return values.groupBy("facility_id", "hour_of_day").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.percentile_approx("availability", 0.5, accuracy).alias("p50"),
        F.percentile_approx("availability", 0.9, accuracy).alias("p90"),
    )


def _hour_after(ts: Column, hours: Column) -> Column:
    return F.timestamp_micros(
        F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_HOUR)) + hours * F.lit(MICROS_PER_HOUR)
    )


def availability_forecast(history: DataFrame, horizon_hours: int = 6, decay: float = 0.7) -> DataFrame:
    """Forecast free spaces per facility for the hours after its latest reading.

    The forecast blends two signals: the facility's mean availability for
    each hour of day over its whole history (its daily profile) and its
    latest reading. The latest reading's deviation from the profile of its
    own hour is carried forward and shrinks by ``decay`` per hour, so near
    hours follow the current state and far hours fall back to the profile.

    ``history`` holds archive rows (facility_id, ingest_ts, ingest_partition,
    ingest_seq, availability, hour_of_day). It is read once, by an aggregate
    with a map-side partial step; only one row per facility and horizon hour
    is ever joined. Needs the session's checkpoint folder.
    """
    rows = history.where(F.col("facility_id").isNotNull() & F.col("availability").isNotNull())
    # One pass over the history: per facility and hour, the mean and the
    # latest reading; the facility's latest reading is the latest of its
    # hours. This result is small (24 rows per facility) and is used three
    # times, so it is checkpointed once rather than recomputed from the
    # history by each use.
    by_hour = rows.groupBy("facility_id", "hour_of_day").agg(
        F.avg("availability").alias("profile_mean"),
        F.count(F.lit(1)).alias("profile_readings"),
        F.max_by(F.struct("ingest_ts", "availability"), F.struct(*WRITE_ORDER)).alias("_last"),
        F.max(F.struct(*WRITE_ORDER)).alias("_last_order"),
    ).checkpoint(eager=True)
    profile = by_hour.select("facility_id", "hour_of_day", "profile_mean", "profile_readings")
    latest = by_hour.groupBy("facility_id").agg(F.max_by("_last", "_last_order").alias("_last")).select(
        "facility_id",
        F.col("_last.ingest_ts").alias("last_observed_at"),
        F.col("_last.availability").alias("last_availability"),
    )
    anchor = latest.withColumn("hour_of_day", utc_hour(F.col("last_observed_at"))).join(
        profile.select("facility_id", "hour_of_day", F.col("profile_mean").alias("_anchor_mean")),
        ["facility_id", "hour_of_day"],
    )
    horizons = anchor.select(
        "facility_id", "last_observed_at", "last_availability", "_anchor_mean",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("horizon_hours"),
    ).withColumn("forecast_for", _hour_after(F.col("last_observed_at"), F.col("horizon_hours")))
    joined = horizons.withColumn("hour_of_day", utc_hour(F.col("forecast_for"))).join(
        profile.select("facility_id", "hour_of_day", "profile_mean"),
        ["facility_id", "hour_of_day"],
        "left",
    )
    deviation = (F.col("last_availability") - F.col("_anchor_mean")) * F.pow(F.lit(decay), F.col("horizon_hours"))
    baseline = F.coalesce(F.col("profile_mean"), F.col("_anchor_mean"))
    return joined.select(
        "facility_id",
        "forecast_for",
        "horizon_hours",
        F.greatest(baseline + deviation, F.lit(0.0)).alias("forecast_availability"),
        F.col("profile_mean"),
        "last_availability",
        "last_observed_at",
    )


# How many readings of one weekday and hour weigh as much as the mean over all weekdays.
WEEKDAY_WEIGHT = 50.0


def _hourly(readings: DataFrame, *keys) -> DataFrame:
    known = readings.where(F.col("facility_id").isNotNull() & F.col("availability").isNotNull())
    return known.groupBy("facility_id", *keys).agg(F.count(F.lit(1)).alias("n"), F.avg("availability").alias("mean"))


def forecast_backtest(archive: DataFrame, decoded: DataFrame, weekday_weight: float = WEEKDAY_WEIGHT) -> DataFrame:
    """Forecast each facility's mean availability in the hours that ``decoded`` covers, from ``archive`` alone.

    The forecast is the facility's mean of the weekday and hour in the archive, drawn towards its mean of
    that hour on all days (``usual_mean``) the fewer readings there were; for an hour unknown to
    the archive, the facility's overall mean. It is null for facilities without any archived value.
    """
    weekday = F.weekday(utc_date("ingest_ts")).alias("weekday")
    hour = utc_hour("ingest_ts").alias("hour_of_day")
    by_weekday = _hourly(archive.select("facility_id", "availability", "hour_of_day", weekday), "hour_of_day", "weekday")
    total = F.sum(F.col("n") * F.col("mean")) / F.sum("n")
    by_hour = _hourly(archive, "hour_of_day").select("facility_id", "hour_of_day", F.col("mean").alias("usual_mean"))
    overall = by_weekday.groupBy("facility_id").agg(total.alias("overall"))
    started = F.timestamp_micros(F.floor(F.unix_micros("ingest_ts") / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
    actual = (
        _hourly(decoded.select("facility_id", "availability", started.alias("hour_start")), "hour_start")
        .select("facility_id", "hour_start", F.col("n").alias("reading_count"), F.col("mean").alias("actual_mean"), F.col("hour_start").alias("ingest_ts"))
        .select("*", hour, weekday)
    )
    near = (F.col("n") * F.col("mean") + F.lit(weekday_weight) * F.col("usual_mean")) / (F.col("n") + F.lit(weekday_weight))
    return (
        actual.join(by_hour, ["facility_id", "hour_of_day"], "left").join(by_weekday, ["facility_id", "hour_of_day", "weekday"], "left").join(overall, "facility_id", "left")
        .select("facility_id", "hour_start", "reading_count", "actual_mean", "usual_mean", F.coalesce(near, "usual_mean", "overall").alias("forecast"))
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Mean absolute errors of the forecast and of the usual mean, for each facility and (facility_id null) over all.

    Over the hours that have a usual mean, each weighing the same.
    """
    known = backtest.where(F.col("usual_mean").isNotNull())
    errors = [F.avg(F.abs(F.col(c) - F.col("actual_mean"))).alias(f"{c}_error") for c in ("forecast", "usual_mean")]
    return known.rollup("facility_id").agg(F.count(F.lit(1)).alias("hours"), *errors)


def usual_availability(archive: DataFrame, least_values: int = 10) -> DataFrame:
    """Mean and sample standard deviation of each facility's availability by hour of day, where enough values are known."""
    known = archive.where(F.col("facility_id").isNotNull() & F.col("availability").isNotNull())
    return known.groupBy("facility_id", "hour_of_day").agg(
        F.avg("availability").alias("usual_mean"), F.stddev_samp("availability").alias("usual_sd"), F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") >= least_values).drop("_n")


def unusual_readings(decoded: DataFrame, usual: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Readings whose availability is more than so many standard deviations from what ``usual`` says for the facility and hour.

    Inactive, late and repeated readings are judged like any other; facilities or hours that ``usual`` lacks never appear.
    """
    readings = decoded.withColumn("hour_of_day", utc_hour("ingest_minute")).join(usual, ["facility_id", "hour_of_day"])
    return readings.where(F.abs(F.col("availability") - F.col("usual_mean")) > deviations * F.col("usual_sd")).select(
        "ingest_partition", "ingest_seq", "ingest_ts", "facility_id", "facility_name", "hour_of_day", "availability", "usual_mean", "usual_sd"
    )
