"""Prepare a corpus of documents for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables, and returns a DataFrame. ``run`` writes every stage's result below the session's
checkpoint folder and reads it back as the next one's input.

Documents are told apart by their ids and texts together, so those that share only an id are
judged each by its own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freespace.llm import decontaminate, language, mixture, shards, simhash
from freespace.llm.storage import stored, unused


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_key``: a number made from a document's id and text."""
    return docs.withColumn("_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents whose text has a language; those without a letter go.

    If no document names its language, there is none to tell apart, and every text with a letter stays.
    """
    profiles = stored(language.learn_profiles(docs.where(F.col("lang") != language.UNKNOWN)), "profiles")
    if profiles.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_of(F.col("text"), profiles)["lang"] != language.UNKNOWN)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and a repeated row once."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, id_col="_key").select(F.col("id").alias("_key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    first = keyed.select("_key", "doc_id").distinct().join(groups, "_key").groupBy("component_id").agg(F.min(order)["_key"].alias("_key"))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item. Null and empty texts contain none and stay."""
    keyed = _keyed(docs)
    hits = decontaminate.benchmark_hits(keyed, spark.read.parquet(f"{tables}/benchmark.parquet"), id_col="_key")
    return keyed.join(hits.where(F.size("spans") > 0).select(F.col("id").alias("_key")), "_key", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take documents as often as the mixture of sources wants them; a document taken twice is two rows.

    Null and empty texts hold no words, so they have the least odds of their source.
    """
    mix = unused(docs, "mix")
    copies = F.col(f"{mix}.copies")
    return mixture.mix_sources(docs, into=mix).where(copies > 0).withColumn(mix, F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Deal the documents into eight shards of nearly the same bytes; null and empty texts weigh one byte.

    Adds the columns shard and slot, with underscores after their names where documents have such columns.
    """
    place = unused(docs, "place")
    added = [F.col(f"{place}.{name}").alias(unused(docs, name)) for name in ("shard", "slot")]
    return shards.deal_into_shards(docs, into=place).select(*docs.columns, *added)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixture", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the result has the columns shard and slot besides its own."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
