"""Where to cut an ordered table so that given amounts of weight lie before each cut.

Keys are text of one length, in lower-case hexadecimal digits, so that they sort as the
numbers they write. Rows are never sorted to find a cut: each round adds up the exact
weight by the next few digits, only for keys that begin like a cut's candidates, and
narrows every cut to one of those ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freespace.llm.storage import stored

DIGITS_PER_ROUND = 3


def hex_key(value: Column) -> Column:
    """A 64-bit integer as 16 digits; negative numbers sort last."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def find_cuts(rows: DataFrame, wanted: DataFrame, key_digits: int) -> DataFrame:
    """Narrow each cut to a range of keys light enough: (stratum, cut, start, below, inside).

    ``rows`` has stratum, key and weight; ``wanted`` has stratum, cut, target (the weight
    before the cut, within its stratum) and tolerance. Keys that begin with ``start`` hold
    the target: ``below`` is the exact weight of the stratum's smaller keys, ``inside`` that
    of the range, which is at most the tolerance, one row, or rows of one key. Cuts of
    strata without rows are left out. Both partial sums and cuts stay small: a round has at
    most 4,096 sums for each cut.
    """
    cuts = stored(wanted.select("stratum", "cut", "target", "tolerance", F.lit("").alias("start"), F.lit(0).cast("long").alias("below")), "cuts")
    for digits in range(0, key_digits, DIGITS_PER_ROUND):
        open_ranges = cuts.select("stratum", "start").distinct()
        begin = rows.withColumn("start", F.substring("key", 1, digits)) if digits else rows.withColumn("start", F.lit(""))
        sums = (
            begin.join(open_ranges, ["stratum", "start"], "left_semi")
            .groupBy("stratum", "start", F.substring("key", 1, digits + DIGITS_PER_ROUND).alias("next"))
            .agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
        )
        cut = Window.partitionBy("stratum", "cut")
        upto = F.col("below") + F.sum("weight").over(cut.orderBy("next"))
        # The first range that reaches the target, or the last one if none does.
        reaching = F.when(F.col("upto") >= F.col("target"), F.col("next"))
        nearest = cut.orderBy(F.asc_nulls_last(reaching), F.desc("next"))
        cuts = stored(
            cuts.select("stratum", "cut", "target", "tolerance", "start", "below").join(sums, ["stratum", "start"]).withColumn("upto", upto)
            .withColumn("nth", F.row_number().over(nearest)).where("nth = 1")
            .select(
                "stratum", "cut", "target", "tolerance", F.col("next").alias("start"),
                (F.col("upto") - F.col("weight")).alias("below"), F.col("weight").alias("inside"), "n",
            ), "cuts",
        )
        if not cuts.where("inside > tolerance and n > 1").head(1):
            break
    return cuts.select("stratum", "cut", "target", "start", "below", "inside")
