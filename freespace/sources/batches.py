"""Tables that grow by batches, so that streams write, jobs read and upkeep merges files at the same time.

A table is a folder of batches, named ``batch=<writer>~<number>~<attempt>``. A writer, such as one
run of a stream, numbers its batches in order. A batch counts once it is complete, and once only,
however often it was tried. Nothing is ever changed or removed in place: ``compact`` writes many
batches as one and then says so in a small file under ``_merged``. That file is what readers go by,
so they get either the old batches or the merged one, and an interrupted run leaves no trace.
"""

import json
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freespace.sources.files import file_names, folder_bytes, read_text, write_text

#: The column that names each row's batch. Names sort in the order in which batches were written.
BATCH = "batch"
_MERGED = "merged-"


def new_writer() -> str:
    """A name for one job's batch; later jobs sort after earlier ones."""
    return f"{time.time_ns() // 1_000_000:015d}-{uuid.uuid4().hex[:12]}"


def _name(writer: str, number: int, attempt: str = "") -> str:
    return f"{writer}~{number:012d}~{attempt}{new_writer()}"


def _folder(path: str, name: str) -> str:
    return f"{path}/{BATCH}={name}"


def holds_batches(spark: SparkSession, path: str) -> bool:
    return bool(file_names(spark, f"{path}/{BATCH}=*"))


def write_batch(df: DataFrame, path: str, writer: str, number: int = 0, partition_by: Sequence[str] = ()) -> str:
    """Add the rows of ``df`` to the table at ``path``; return the batch's name.

    Writing batch ``number`` of a ``writer`` again replaces it. A folder that holds other files is
    refused, since readers of its batches wouldn't see them.
    """
    others = [n for n in file_names(df.sparkSession, f"{path}/*") if not n.startswith((f"{BATCH}=", "_", "."))]
    if others or file_names(df.sparkSession, f"{path}/_spark_metadata"):
        raise ValueError(f"{path} holds files that aren't batches, such as {(others or ['_spark_metadata'])[0]}")
    name = _name(writer, number)
    df.write.partitionBy(*partition_by).parquet(_folder(path, name))
    return name


def _merges(spark: SparkSession, path: str) -> list[dict]:
    return [json.loads(read_text(spark, f"{path}/_merged/{name}")) for name in file_names(spark, f"{path}/_merged/*.json")]


def current_batches(spark: SparkSession, path: str) -> list[str]:
    """Names of the batches that make up the table now, in the order written."""
    merges = _merges(spark, path)
    replaced, upto = {name for m in merges for name in m["merged"]}, {}
    for merge in merges:
        for writer, number in merge["upto"].items():
            upto[writer] = max(number, upto.get(writer, number))
    batches = {}
    for folder in file_names(spark, f"{path}/{BATCH}=*/_SUCCESS", level=1):
        name = folder.removeprefix(f"{BATCH}=")
        writer, number, attempt = name.split("~")
        if not attempt.startswith(_MERGED) and int(number) > upto.get(writer, -1):
            batches[writer, number] = max(name, batches.get((writer, number), name))
    return sorted([*batches.values(), *(m["name"] for m in merges if m["name"] not in replaced)])


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders that no new reader opens: merged, repeated or unfinished batches.

    They may go once every query planned before they were merged has ended, and no writer is at work.
    """
    current = {f"{BATCH}={name}" for name in current_batches(spark, path)}
    return [f"{path}/{name}" for name in file_names(spark, f"{path}/{BATCH}=*") if name not in current]


def read_batches(spark: SparkSession, path: str, schema: T.StructType, names: Sequence[str] | None = None) -> DataFrame:
    """The table's rows, with the name of their batch in a last column; only of batches ``names`` if given."""
    names = current_batches(spark, path) if names is None else names
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())])
    if not names:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(*(_folder(path, name) for name in names)).select(*full.names)


def _worth_merging(spark: SparkSession, path: str) -> list[str]:
    """All unmerged batches, and the last merged ones while they are no larger than what joins them.

    So a row is rewritten a few times only, however long the table grows.
    """
    names = current_batches(spark, path)
    chosen = [name for name in names if f"~{_MERGED}" not in name]
    size = sum(folder_bytes(spark, _folder(path, name)) for name in chosen)
    for name in reversed([name for name in names if f"~{_MERGED}" in name]):
        own = folder_bytes(spark, _folder(path, name))
        if own > size:
            break
        chosen.append(name)
        size += own
    return chosen


def compact(
    spark: SparkSession, path: str, schema: T.StructType, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows, partition_by: Sequence[str] = (),
) -> None:
    """Merge the table's small batches into one, while streams write to it and jobs read it.

    ``keep`` may leave out rows that readers pass over anyway, such as earlier values of a key; it
    gets and returns rows with their batch. One compaction of a table may run at a time. If the
    merged batch has no fewer files than the old ones, the table stays as it is.
    """
    names = _worth_merging(spark, path)
    if not names:
        return
    rows = read_batches(spark, path, schema, names)
    merged = _write_merged(keep(rows).select(*schema.names), path, names, partition_by)
    if len(read_batches(spark, path, schema, [merged]).inputFiles()) < len(rows.inputFiles()):
        _record_merge(spark, path, merged, names)


def _write_merged(rows: DataFrame, path: str, names: Sequence[str], partition_by: Sequence[str]) -> str:
    last = max(names).split("~")
    merged = _name(last[0], int(last[1]), _MERGED)
    rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(_folder(path, merged))
    return merged


def _record_merge(spark: SparkSession, path: str, merged: str, names: Sequence[str], note: str | None = None) -> None:
    """Make readers open batch ``merged`` in place of the batches ``names``, in one step."""
    upto: dict[str, int] = {}
    for writer, number, attempt in (name.split("~") for name in names):
        if not attempt.startswith(_MERGED):
            upto[writer] = max(int(number), upto.get(writer, 0))
    record = {"name": merged, "upto": upto, "merged": [name for name in names if f"~{_MERGED}" in name], "note": note}
    write_text(spark, f"{path}/_merged/{merged}.json", json.dumps(record))


def take_out(
    spark: SparkSession, path: str, schema: T.StructType, leaving: Column, store: Callable[[DataFrame], str], partition_by: Sequence[str] = (),
) -> None:
    """Take the rows that ``leaving`` picks out of the table, once ``store`` has put them, or what is to be kept of them, elsewhere.

    ``store`` gets these rows and returns a note, such as the name of a batch. The note appears among
    :func:`notes` in the same step in which the rows leave, so an interrupted run has neither effect.
    Only batches that hold such rows are rewritten, with earlier ones of the same writers. Streams may
    write meanwhile, but no other upkeep of the table may run.
    """
    names = current_batches(spark, path)
    held = {r[BATCH] for r in read_batches(spark, path, schema, names).where(leaving).select(BATCH).distinct().collect()}
    if not held:
        return
    upto: dict[str, str] = {}
    for name in sorted(n for n in held if f"~{_MERGED}" not in n):
        upto[name.split("~")[0]] = name
    chosen = [n for n in names if n in held or (f"~{_MERGED}" not in n and n <= upto.get(n.split("~")[0], ""))]
    rows = read_batches(spark, path, schema, chosen)
    note = store(rows.where(leaving).drop(BATCH))
    merged = _write_merged(rows.where(~F.coalesce(leaving, F.lit(False))).select(*schema.names), path, chosen, partition_by)
    _record_merge(spark, path, merged, chosen, note)


def notes(spark: SparkSession, path: str) -> list[str]:
    """What :func:`take_out` noted down whenever rows left the table."""
    return [m["note"] for m in _merges(spark, path) if m.get("note")]
