"""Documents dealt into shards of equal bytes, by histogram sort.

Documents are ordered by a hash of their text, so that equal texts lie side by side and
every shard is a fair mixture. The places to cut that order are found from exact byte
counts (see ``cuts``); only then do the documents move, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freespace.llm.cuts import find_cuts, hex_key
from freespace.llm.storage import stored

#: Largest share of a shard's bytes by which a cut may miss its place.
TOLERANCE = 0.001
#: Largest share of a shard's bytes that a group of copies may have to stay in one shard for certain.
LIGHT_GROUP = 0.01
#: Runs of slots numbered side by side within each shard.
SLOT_RUNS = 512
_TEXT_DIGITS = 16


def text_bytes(text: Column) -> Column:
    """A text's UTF-8 bytes plus one for its separator; 1 for a null text."""
    return F.coalesce(F.octet_length(text.cast("string")), F.lit(0)).cast("long") + 1


def deal_into_shards(
    docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", into: str = "place",
) -> DataFrame:
    """Add a struct<shard, slot> named ``into`` to every document (replacing a column of that name).

    Shards 0 to ``shards`` - 1 hold nearly the same bytes of text; slots count a shard's rows
    from 0 without gaps. Copies of a text share a shard, unless they hold over a hundredth of a
    shard's bytes: such a group may be cut by a hash of the ids. Rows that repeat both text and id can't be
    told apart and stay together. Null texts count as one group, null ids likewise. An empty
    table gives an empty table.
    """
    text, doc_id = F.col(text_col), F.col(id_col)
    # xxhash64 passes over nulls, so a null text hashes like the empty row.
    key = F.concat(hex_key(F.xxhash64(text)), hex_key(F.xxhash64(doc_id)))
    run = F.pmod(F.xxhash64(doc_id, F.lit("slot")), F.lit(SLOT_RUNS))
    rows = stored(docs.select(F.lit(0).alias("stratum"), key.alias("key"), text_bytes(text).alias("weight"), run.alias("run")), "keys")
    total = rows.agg(F.sum("weight")).first()[0] or 0
    wanted = docs.sparkSession.range(1, shards).select(
        F.lit(0).alias("stratum"), F.col("id").cast("int").alias("cut"), (F.col("id") * total / shards).alias("target"),
        F.lit(total / shards * TOLERANCE).alias("tolerance"),
    )
    cuts = find_cuts(rows, wanted, 32).orderBy("cut").collect()
    # A cut falls before or after the range that holds its target, whichever is nearer.
    bounds = [c["start"] if c["target"] - c["below"] < c["below"] + c["inside"] - c["target"] else c["start"] + "g" for c in cuts]
    # Bounds longer than a text's hash cut a group of copies; light groups go whole into the later shard.
    group = F.substring("key", 1, _TEXT_DIGITS)
    split = {b[:_TEXT_DIGITS] for b in bounds if len(b) > _TEXT_DIGITS}
    if split:
        weights = rows.where(group.isin(*split)).groupBy(group.alias("text")).agg(F.sum("weight").alias("weight"))
        light = {r["text"] for r in weights.where(F.col("weight") <= total / shards * LIGHT_GROUP).collect()}
        bounds = [b[:_TEXT_DIGITS] if b[:_TEXT_DIGITS] in light else b for b in bounds]
    shard = sum((F.when(F.col("_key") >= b, 1).otherwise(0) for b in bounds), F.lit(0))

    runs = rows.withColumnRenamed("key", "_key").groupBy(shard.alias("_shard"), F.col("run").alias("_run")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("_shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("_shard", "_run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    in_run = F.row_number().over(Window.partitionBy("_shard", "_run").orderBy("_key"))
    return (
        docs.withColumns({"_key": key, "_run": run}).withColumn("_shard", shard)
        .withColumn("_nth", in_run).join(F.broadcast(offsets), ["_shard", "_run"])
        .withColumn(into, F.struct(F.col("_shard").alias("shard"), (F.col("_offset") + F.col("_nth") - 1).alias("slot")))
        .drop("_key", "_run", "_shard", "_nth", "_offset")
    )
