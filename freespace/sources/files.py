"""Readers for the feed's tables, batch and streaming.

Every reader passes an explicit schema: nothing is inferred, an empty folder
reads as zero typed rows, and a missing path is an error.
"""

from pyspark.sql import DataFrame, SparkSession

from freespace.schemas import MESSAGE_SCHEMA, POLL_SCHEMA, ROLLUP_SCHEMA


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    target, fs = _hadoop_path(spark, path)
    return bool(fs.exists(target))


def file_time(spark: SparkSession, path: str) -> int:
    """When the file at ``path`` was last written, in milliseconds since 1970."""
    target, fs = _hadoop_path(spark, path)
    return fs.getFileStatus(target).getModificationTime()


def file_names(spark: SparkSession, pattern: str, level: int = 0) -> list[str]:
    """Names of the files and folders that match a path pattern; with ``level`` 1, of the folders they are in."""
    target, fs = _hadoop_path(spark, pattern)
    names = []
    for status in fs.globStatus(target) or []:
        found = status.getPath()
        for _ in range(level):
            found = found.getParent()
        names.append(found.getName())
    return names


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    target, fs = _hadoop_path(spark, path)
    return fs.getContentSummary(target).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file's contents."""
    target, fs = _hadoop_path(spark, path)
    stream = fs.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears under its name only when it is complete."""
    target, fs = _hadoop_path(spark, path)
    unfinished, _ = _hadoop_path(spark, f"{path}.unfinished")
    stream = fs.create(unfinished, True)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if not fs.rename(unfinished, target):
        raise OSError(f"could not write {path}")


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if missing, on whatever file system it names."""
    target, fs = _hadoop_path(spark, path)
    fs.mkdirs(target)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Topic messages landed as Parquet (a message folder)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_path(path: str) -> str:
    """A path a file stream source can watch.

    File stream sources watch folders or glob patterns. A single landed file
    is addressed by a glob that matches only itself.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
    return f"{head}[{last}]"


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landing in a folder, as a stream (the offline stand-in for a topic)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """The messages that a stream publishes to a folder, as a stream; only what it has committed."""
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(path)


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    stream: bool = True,
    **options: str,
) -> DataFrame:
    """Subscribe to a Kafka topic; gives the same columns as a message folder.

    Needs the Spark Kafka connector on the classpath. ``options`` pass through
    (for instance ``maxOffsetsPerTrigger`` or ``minPartitions``, which spread
    a single-partition topic over several tasks).
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    """Landed endpoint responses."""
    return spark.read.schema(POLL_SCHEMA).parquet(path)


def read_poll_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Endpoint responses landing in a folder, as a stream."""
    reader = spark.readStream.schema(POLL_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The serving table of hourly means."""
    return spark.read.schema(ROLLUP_SCHEMA).parquet(path).select(*ROLLUP_SCHEMA.names)
