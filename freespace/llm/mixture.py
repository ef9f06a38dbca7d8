"""A mixture of sources with target shares of its words, by Pareto order sampling.

Each document is expected a number of times that suits its source's target, longer ones more
often than short ones. Its whole copies are certain. What is left is the chance of one copy more,
and a sample of fixed size decides on those: each document draws a random number u, and documents
are ranked by the odds of u over the odds of their inclusion. The first ones are taken until they
hold the words that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freespace.llm.cuts import find_cuts, hex_key
from freespace.llm.storage import stored, unused

#: How sources weigh in turn, in the order of their names.
WEIGHTS = (5, 2, 1)
#: How often a document may be taken, and a source's words used, at most.
MOST_COPIES = 3
#: Share of a source's words by which its cut may miss before one more document closes the gap.
TOLERANCE = 0.0001
_RANK_DIGITS = 13
#: What a source says about how often its documents are to be taken.
_ODDS = ("share", "spread", "average", "length")


def word_count(text: Column) -> Column:
    """Runs of anything but white space; none in a null text."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """(source, stratum, source_size, average, target) from (source, size), one row for each source; ``average`` is words a document.

    Sources in code point order, null last, weigh ``weights`` in turn and share all words by
    weight. None gets more than ``most`` times its own words; the excess goes to the others
    by weight, until none is above. Sources are filled from the one that reaches its limit
    first: its share of what is left is either within its limit, and then so are all later
    ones, or the limit is its target.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.avg("size")).alias("average"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("stratum") % len(weights) + 1).cast("int"))
    filled = Window.orderBy("limit_per_weight", "stratum")
    earlier, others = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    return (
        total.withColumn("stratum", number).withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(most))).withColumn("limit_per_weight", F.col("most") / F.col("weight"))
        .withColumn("per_weight", left / F.sum("weight").over(others))
        .withColumn("per_weight", F.max("per_weight").over(Window.partitionBy()))
        .select("source", "stratum", "source_size", "average", F.least("most", F.col("per_weight") * F.col("weight")).alias("target"))
    )


def _length(size: Column, average: Column) -> Column:
    """How long a document is, in thousandths: 0 without words, 500 at its source's average, near 1000 far above."""
    return F.coalesce(F.try_divide(1000 * size, size + average), F.lit(0)).cast("long")


def _expected(size: Column, source: dict[str, Column]) -> Column:
    """How often a document is to be taken on average.

    Weighted by words, a source's documents lie as far above its share as below, so their words add
    up to its target. ``spread`` keeps all between none and the most copies.
    """
    return source["share"] + source["spread"] * (_length(size, source["average"]) - source["length"]) / 1000


def _rank(u: Column, inclusion: Column, doc_id: Column) -> Column:
    """Odds of u over the odds of inclusion, brought to 0..1 and written as digits that sort alike."""
    u_odds, own_odds = u * (1 - inclusion), (1 - u) * inclusion
    scaled = (u_odds / (u_odds + own_odds) * F.lit(float(1 << 52) - 1)).cast("long")
    return F.concat(F.lower(F.lpad(F.hex(scaled), _RANK_DIGITS, "0")), hex_key(F.xxhash64(doc_id)))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", into: str = "mix",
) -> DataFrame:
    """Add a struct<size, source_size, target, copies, expected> named ``into`` (replacing a column of that name).

    ``size`` is the document's words, ``source_size`` and ``target`` are its source's words
    there are and wanted, ``copies`` says how often the mixture takes the document: 0 to
    ``most``. ``expected`` is the mean of that over all seeds: documents longer than their source's
    average are taken more often than shorter ones, unless the source gives all it may. A run with
    the same ids and seed takes the same. Each source comes as near to its
    target as whole documents allow: the sample stops before it would pass the target, and the
    one document whose size fits the remaining gap best is added. Documents without words have
    the least odds of their source. A null source is a source of its own; repeated rows of
    one id are taken or left together. An empty table gives an empty table.
    """
    doc_id = F.col(id_col)
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    sizes = stored(docs.select(F.col(source_col).alias("source"), doc_id.alias("id"), u.alias("u"), word_count(F.col(text_col)).alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, most), "targets")
    share = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(1.0)
    spread = F.when(F.col("source_size") > 0, F.least(F.col("share"), most - F.col("share"))).otherwise(0.0)
    same_source = F.col("d.source").eqNullSafe(F.col("s.source"))
    # Whole numbers are added up, so that the sums don't depend on the order of the rows.
    lengths = (
        sizes.alias("d").join(targets.alias("s"), same_source)
        .groupBy("stratum").agg(F.sum(F.col("size") * _length(F.col("size"), F.col("average"))).alias("lengths"))
    )
    sources = stored(
        targets.join(lengths, "stratum").withColumn("share", share).withColumn("spread", spread)
        .withColumn("length", F.coalesce(F.try_divide("lengths", "source_size"), F.lit(0.0))).drop("lengths"), "sources",
    )
    expected = _expected(F.col("size"), {c: F.col(c) for c in _ODDS})
    drawn = (
        sizes.alias("d").join(sources.alias("s"), same_source)
        .select("stratum", "id", "u", "size", expected.alias("expected")).withColumn("whole", F.floor("expected"))
    )
    ranked = drawn.where("expected > whole").select(
        "stratum", _rank(F.col("u"), F.col("expected") - F.col("whole"), F.col("id")).alias("key"), F.col("size").alias("weight"),
    )
    certain = drawn.groupBy("stratum").agg(F.sum(F.col("size") * F.col("whole")).alias("certain"), F.max(F.col("expected") > F.col("whole")).alias("open"))
    wanted = sources.join(certain.where("open"), "stratum").select(
        "stratum", F.lit(0).alias("cut"), (F.col("target") - F.col("certain")).alias("target"), (F.col("source_size") * TOLERANCE).alias("tolerance"),
    )
    cuts = find_cuts(ranked, wanted, _RANK_DIGITS + 16).select("stratum", F.col("start").alias("bound"), (F.col("target") - F.col("below")).alias("gap"))
    fits = F.abs(F.col("weight") - F.col("gap"))
    closing = (
        ranked.join(cuts, "stratum").where((F.col("key") >= F.col("bound")) & (fits < F.col("gap")))
        .groupBy("stratum").agg(F.min(F.struct(fits.alias("miss"), "key"))["key"].alias("extra"))
    )
    own, size, times, rank = (unused(docs, name) for name in ("_source", "_size", "_times", "_rank"))
    state = stored(sources.join(cuts, "stratum", "left").join(closing, "stratum", "left"), "mixture").select(
        F.struct("source", "source_size", "target", "bound", "extra", *_ODDS).alias(own)
    )
    part = {c: F.col(f"{own}.{c}") for c in ("source_size", "target", "bound", "extra", *_ODDS)}
    whole = F.floor(times)
    chosen = (F.col(times) > whole) & ((F.col(rank) < part["bound"]) | (F.col(rank) == part["extra"]))
    return (
        docs.join(state, F.col(source_col).eqNullSafe(F.col(f"{own}.source")))
        .withColumn(size, word_count(F.col(text_col))).withColumn(times, _expected(F.col(size), part))
        .withColumn(rank, _rank(u, F.col(times) - whole, doc_id))
        .withColumn(into, F.struct(
            F.col(size).alias("size"), part["source_size"].alias("source_size"), part["target"].alias("target"),
            (whole + F.when(chosen, 1).otherwise(0)).cast("int").alias("copies"), F.col(times).alias("expected"),
        )).drop(own, size, times, rank)
    )
