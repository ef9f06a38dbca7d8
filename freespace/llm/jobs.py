"""Jobs over a folder of tables: each applies one operator to a whole table and reports per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freespace.llm import decontaminate, divergence, language, licences, mixture, packed, pages, passages, quality, repeats, shards, simhash, tokens
from freespace.llm.storage import stored
from freespace.plans.workspace import work_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how many of their words those cover."""
    hits = decontaminate.benchmark_hits(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    n_hit = decontaminate.words_hit(F.col("spans"))
    return hits.select(
        F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near duplicates."""
    return simhash.near_duplicates(_table(spark, tables, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
    )


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from learning so that accuracy can be measured on it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's language, learned from the labels of the documents that aren't held out."""
    docs = _table(spark, tables, "documents")
    profiles = language.learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard of eight and its slot there; shards hold nearly the same bytes."""
    docs = _table(spark, tables, "documents").select(
        "doc_id", "text", shards.text_bytes(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return shards.deal_into_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "place.shard", "place.slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mixture of all sources takes, next to its source's target."""
    mix = F.col("mix")
    return mixture.mix_sources(_table(spark, tables, "documents")).select(
        "doc_id", mix["size"].alias("size"), mix["source_size"].alias("source_size"), mix["target"].alias("target"),
        (mix["size"] * mix["copies"]).alias("taken"), mix["copies"].alias("copies"),
    )


def document_tokens(spark: SparkSession, tables: str, tokenizer_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Every document's bytes and tokens, and whether its tokens exceed a context of ``limit``.

    The tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names, unless given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = F.col("text")
    counted = _table(spark, tables, "documents").select(
        "doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), tokens.token_count(spark, text, tokenizer_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's word statistics and whether it is kept, by rules learned from the quality labels."""
    counts = _table(spark, tables, "documents").select("doc_id", quality.text_statistics(F.col("text")).alias("s"))
    stats = stored(counts.select("doc_id", "s.*"), "statistics").withColumn("base_failed", quality.fails_basics(F.col("n_words"), F.col("n_repeat_words")))
    labels = _table(spark, tables, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = quality.learn_decision_list(stats.where("not base_failed").join(labels, "doc_id"))
    return stats.withColumn("rule", quality.verdict(rules)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule",
    )


def licence_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notices in every document, best match first named; null and empty without any."""
    found = _table(spark, tables, "documents").select("doc_id", licences.licence_notices(F.col("text")).alias("found"))
    best = F.array_max("found")
    return found.select(
        "doc_id", best["licence"].alias("licence"), best["dice"].alias("dice"),
        F.array_sort(F.array_distinct(F.col("found.licence"))).alias("licences"),
    )


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_articles(_table(spark, tables, "pages")).select(
        "page_id", "url", F.col("article").alias("text"), F.char_length("article").cast("long").alias("n_chars"),
    )


def unrepeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """How many words every document loses to passages seen earlier, and a digest of what it keeps."""
    return passages.drop_repeated_passages(_table(spark, tables, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
    )


def source_audit(spark: SparkSession, tables: str) -> DataFrame:
    """How far each source's words differ from those of the language's other sources, and which terms it uses most beyond the usual."""
    pairs, terms = divergence.source_divergence(_table(spark, tables, "documents"))
    return pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term"))).select("lang", "source", "part", "item", "value", "rank")


def periodic_passages(docs: DataFrame) -> DataFrame:
    """For each document (doc_id, text) its longest periodic run, and digests of all runs and of the text cut to one period each."""
    found = docs.select("doc_id", repeats.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # The longest run; of equally long ones the first, then the one of the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return found.withColumn("best", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.col2")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.col3")).alias("period"), F.call_function("div", 1000 * F.col("best.length"), -F.col("best.col3")).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def packed_tokens(spark: SparkSession, tables: str, target: str | None = None, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all documents' tokens as packed files at ``target``, or in a new folder, and report on what these files hold.

    The tokenizer is word_bpe_49k.json in the folder that TOKENIZER_DIR names, unless given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = target or work_dir(spark, "packed_tokens")
    packed.write_packed(_table(spark, tables, "documents"), out, tokenizer_file, end_id)
    return packed.read_packed(spark, out).select(
        "doc_id", "start", F.call_function("div", F.octet_length("ids"), F.lit(4)).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
    )
