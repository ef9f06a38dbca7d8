"""How far the sources of each language differ in the words they use.

Terms are counted inside the tasks that read the texts, by Arrow's own string and grouping
functions; Spark merges the partial counts. Every share is a whole number of billionths, so
that results don't depend on how rows are spread. Two sources are compared over all terms of their
language: shards of the merged counts, each a matrix of terms by sources, add up their part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freespace.llm.storage import stored
from freespace.llm.words import text_slices

#: Everything but letters: ASCII outside A-Z and a-z.
NON_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares are counted in billionths.
WHOLE = 1_000_000_000
#: Partial counts a task holds before it hands them on, and numbers in one block of a matrix.
_COUNTS_HELD = 1 << 20
_BLOCK_CELLS = 1 << 21

_COUNTS = "lang string, source string, term string, n long, docs long"


def _count_slice(part: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of every (lang, source, term); the empty term counts the documents alone."""
    words = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), NON_LETTERS)
    found = pa.table({"row": pc.list_parent_indices(words), "term": pc.list_flatten(words)})
    found = found.filter(pc.not_equal(found["term"], "")).combine_chunks()
    terms = found["term"].combine_chunks().dictionary_encode() if len(found) else pa.array([], pa.string()).dictionary_encode()
    if isinstance(terms, pa.ChunkedArray):
        terms = terms.combine_chunks()
    by_doc = pa.table({"row": found["row"], "term": terms.indices}).group_by(["row", "term"]).aggregate([([], "count_all")])
    row = by_doc["row"]
    counted = pa.table({
        "lang": part.column("lang").take(row.combine_chunks()), "source": part.column("source").take(row.combine_chunks()),
        "term": terms.dictionary.take(by_doc["term"].combine_chunks()), "n": by_doc["count_all"], "docs": pa.array(np.ones(len(by_doc), np.int64)),
    })
    whole = pa.table({
        "lang": part.column("lang"), "source": part.column("source"), "term": pa.array([""] * len(part), pa.string()),
        "n": pa.array(np.zeros(len(part), np.int64)), "docs": pa.array(np.ones(len(part), np.int64)),
    })
    return _merge([counted, whole])


def _merge(tables: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(["lang", "source", "term", "n", "docs"])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for part in text_slices(batch, "text"):
            held.append(_count_slice(part))
            size += len(held[-1])
            if size > _COUNTS_HELD:
                held = [_merge(held)]
                size = len(held[0])
                if 2 * size > _COUNTS_HELD:
                    yield from held[0].to_batches()
                    held, size = [], 0
    if held:
        yield from _merge(held).to_batches()


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each (lang, source) uses each term, and in how many documents.

    Terms are runs of letters, in which everything outside ASCII counts as a letter, with A-Z in
    lower case. A null text, lang or source counts as empty. Each group also has a row with the
    empty term, which counts its documents, so that groups without terms aren't lost.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    return texts.mapInArrow(_partial_counts, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: str, terms: str) -> Column:
    """The share of a term in billionths, 1 at least: counts are raised by one, so that no share is zero."""
    raised = (count + 1).cast("decimal(19,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", raised, (F.col(total) + F.col(terms)).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compare_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, shares: a term's share in every source) into sums over all terms for each two sources."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            shares = batch.column("shares").filter(pc.equal(langs.indices, code))
            sources = len(shares[0])
            matrix = shares.flatten().to_numpy().reshape(-1, sources)
            total = sums.setdefault(lang, np.zeros((sources, sources), np.int64))
            step = max(1, _BLOCK_CELLS // sources)
            for block in (matrix[k:k + step] for k in range(0, len(matrix), step)):
                for a in range(sources):
                    difference = block[:, a:a + 1] - block
                    total[a] += (difference * difference // block).sum(axis=0)
    for lang, total in sums.items():
        for a, row in enumerate(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(row), pa.string()), pa.array(np.full(len(row), a), pa.int32()), pa.array(np.arange(len(row)), pa.int32()), pa.array(row)],
                names=["lang", "a", "b", "value"],
            )


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> tuple[DataFrame, DataFrame]:
    """Compare the sources of every language: (pairs, terms), both with lang, source, item, value, rank.

    ``pairs`` has a row for each source and other source (item) of a language, with the sum over all
    terms of (p - q)^2 / q, each rounded down; p is the term's share in the source and q that in the other.
    ``terms`` names the ``top_terms`` terms that a source uses more than its language does, by the same measure.
    Only terms found in ``min_docs`` documents of the language count; without any, pairs have the
    value 0. Ranks start at 1 for the greatest value, ties in byte order. An empty table gives no rows.
    """
    counts = stored(term_counts(docs), "term_counts")
    kept = (
        counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= min_docs).select("lang", "term", "lang_n")
    )
    used = stored(counts.where("term != ''").join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "kept_terms")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    vocabulary = used.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("n_terms"))
    lang_totals = totals.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    groups = stored(
        groups.join(vocabulary, "lang", "left").join(lang_totals, "lang", "left").fillna(0, ["n_terms", "lang_total"])
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "source_totals",
    )
    shares = stored(used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "place", _share(F.col("n"), "total", "n_terms").alias("p"), _share(F.col("lang_n"), "lang_total", "n_terms").alias("q"),
    ), "term_shares")

    # Each language's sources in order, with the share of a term that a source never uses.
    unused = F.array_sort(F.collect_list(F.struct("place", _share(F.lit(0), "total", "n_terms").alias("p"))))
    sources = groups.where("n_terms > 0").groupBy("lang").agg(unused.alias("sources"))
    used_by = shares.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("place", "p"))).alias("used_by"))
    rows = used_by.join(sources, "lang").select("lang", F.transform("sources", lambda s: F.coalesce(F.col("used_by")[s["place"]], s["p"])).alias("shares"))
    sums = rows.mapInArrow(_compare_shards, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))

    a = groups.select("lang", "source", F.col("place").alias("a"))
    b = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = a.join(b, "lang").where("a != b").join(sums, ["lang", "a", "b"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank), terms.select("*", rank).where(F.col("rank") <= top_terms)
