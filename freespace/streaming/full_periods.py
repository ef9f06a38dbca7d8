"""The list of stretches in which each car park was full, kept up to date by a stream.

Below the result's folder, each run of the stream keeps two tables: ``readings`` holds what was said
about fullness, by date, and ``pieces`` the summaries of each facility's hours. A micro-batch
summarises anew only the hours that its messages belong to, however late they are.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freespace.operators.fullness import FULLNESS_COLUMNS, FULLNESS_SCHEMA, PIECE_SCHEMA, full_periods, fullness, hourly_pieces
from freespace.operators.messages import decode_messages
from freespace.sources.batches import BATCH, compact, read_batches, write_batch
from freespace.sources.files import ensure_folder, file_names
from freespace.streaming.jobs import in_batches, start


def start_full_periods(messages: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the stretches in which car parks were full up to date as messages arrive; see :func:`read_full_periods`."""
    ensure_folder(messages.sparkSession, result_path)

    def write(batch: DataFrame, run: str, number: int) -> None:
        spark, tables = batch.sparkSession, f"{result_path}/run={run}"
        write_batch(fullness(decode_messages(batch, FULLNESS_COLUMNS)), f"{tables}/readings", run, number, ["reading_date"])
        readings = read_batches(spark, f"{tables}/readings", FULLNESS_SCHEMA)
        new = readings.where(F.split_part(F.col(BATCH), F.lit("~"), F.lit(2)) == f"{number:012d}")
        dates = [row.reading_date for row in new.select("reading_date").distinct().collect()]
        touched = new.select("facility_id", "hour").distinct()
        changed = readings.where(F.col("reading_date").isin(dates)).join(touched, ["facility_id", "hour"], "left_semi")
        write_batch(hourly_pieces(changed), f"{tables}/pieces", run, number)

    writer = messages.writeStream.foreachBatch(in_batches(checkpoint, write)).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def _latest(pieces: DataFrame) -> DataFrame:
    """Each hour's pieces as last written."""
    hour = Window.partitionBy("facility_id", "hour").orderBy(F.desc(BATCH))
    return pieces.withColumn("_rank", F.rank().over(hour)).where("_rank = 1").drop("_rank")


def _current_run(spark: SparkSession, result_path: str) -> str:
    return f"{result_path}/{max(file_names(spark, f'{result_path}/run=*'), default='run=none')}"


def read_full_periods(spark: SparkSession, result_path: str) -> DataFrame:
    """The stretches as of the last micro-batch; those of the latest run if the stream was begun anew."""
    return full_periods(_latest(read_batches(spark, f"{_current_run(spark, result_path)}/pieces", PIECE_SCHEMA)))


def compact_full_periods(spark: SparkSession, result_path: str) -> None:
    """Merge the small batches of both tables in place."""
    run = _current_run(spark, result_path)
    compact(spark, f"{run}/readings", FULLNESS_SCHEMA, partition_by=["reading_date"])
    compact(spark, f"{run}/pieces", PIECE_SCHEMA, _latest)
