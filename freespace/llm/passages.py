"""Passages that documents share, removed wherever they were seen before.

Only runs of ``window`` words that occur twice or more matter, and such a run holds shorter
runs that do, too. So the search goes by levels: short runs that occur once rule out all
windows around them, and only the others are looked at again at twice the length, up to the
full window. A short run stands for all windows in which its hash is the least, which copies
of a window agree on; so a level looks at a fraction of the words, and yet misses no window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freespace.llm.words import Words, mix, text_slices, window_hashes

WINDOW_WORDS = 20
FIRST_LEVEL = 10
#: Before the last level 48 bits of a hash do: two runs taken for equal are told apart later.
_SHORT = np.uint64(0xFFFFFFFFFFFF0000)


def levels(window: int, first: int) -> list[int]:
    """Lengths from ``first`` words on, doubling, and the full window at the end."""
    out = [min(first, window)]
    while out[-1] < window:
        out.append(min(2 * out[-1], window))
    return out


def _least_run(words: np.ndarray, length: int, window: int) -> np.ndarray:
    """For each window, where its run of ``length`` words with the least hash starts; the first one of equals."""
    runs, n = window_hashes(words, length, length), len(words) - window + 1
    least, at = runs[:n].copy(), np.zeros(n, dtype=np.int64)
    for k in range(1, window - length + 1):
        other = runs[k:k + n]
        less = other < least
        np.copyto(least, other, where=less)
        at[less] = k
    return at + np.arange(n)


def _runs(part: pa.RecordBatch, length: int, before: int | None, window: int) -> tuple[np.ndarray, ...]:
    """Row, first word and hash of the runs to look at: those that stand for a window still in question."""
    words = Words(part.column("text"))
    hashes = words.hashes()
    starts = np.flatnonzero(words.left() >= window)
    if before and len(starts):
        repeated, lists = np.zeros(len(words), dtype=bool), part.column("repeated")
        repeated[lists.flatten().to_numpy() + np.repeat(words.first[:-1], lists.value_lengths().to_numpy())] = True
        starts = starts[repeated[_least_run(hashes, before, window)[starts]]]
    if length < window and len(starts):
        starts = np.unique(_least_run(hashes, length, window)[starts])
    row = words.row[starts]
    return row, starts - words.first[row], window_hashes(hashes, length, length)[starts] if len(starts) else np.zeros(0, dtype=np.uint64)


def _level(docs: DataFrame, length: int, before: int | None, window: int) -> DataFrame:
    """(h, id, at, again): runs of one level; ``again`` if the same batch settles that they count.

    Of equal runs in a batch of rows only the first is left open, so a passage in a third of
    all documents sends one open row for each batch to the task that compares it. The others
    are settled: they repeat. Up to the last level this settles the first one as well.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if before:
                batch = batch.filter(batch.column("repeated").is_valid())
            found, offset = [], 0
            for part in text_slices(batch, "text"):
                row, at, h = _runs(part, length, before, window)
                found.append((row + offset, at, h))
                offset += part.num_rows
            if not found:
                continue
            row, at, h = (np.concatenate(x) for x in zip(*found, strict=True))
            place = pc.rank(batch.column("id"), sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)[row]
            order = np.lexsort((at, place, h))
            row, at, h, place = row[order], at[order], h[order], place[order]
            new = np.concatenate(([True], h[1:] != h[:-1]))[:len(h)]
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            # Rows that repeat an id are one document, so its windows are all first ones.
            again = (place != place[first]) | (at != at[first])
            if length < window:
                again |= np.bincount(first, minlength=len(h))[first] > 1
            h = np.where(new, h, mix(h + np.arange(len(h), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
            if length < window:
                h = h & _SHORT
            # Back in the order of the texts, in which ids and places take less room in the shuffle.
            given = np.argsort(order)
            yield pa.record_batch([
                pa.array(h[given].view(np.int64)), batch.column("id").take(pa.array(row[given])), pa.array(at[given].astype(np.int32)), pa.array(again[given]),
            ], names=["h", "id", "at", "again"])

    return docs.mapInArrow(look, f"h long, id {docs.schema['id'].dataType.simpleString()}, at int, again boolean")


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, first_level: int = FIRST_LEVEL) -> DataFrame:
    """(id, repeated): where windows start in (id, text) rows that also start earlier, as word numbers.

    Earlier means in a document of smaller id, or earlier in the same one. Documents without
    such a window are left out.
    """
    same, before, searched = Window.partitionBy("h"), None, docs
    for length in levels(window, first_level):
        runs = _level(searched, length, before, window)
        if length < window:
            counts = F.col("again") | (F.count("*").over(same) > 1)
        else:
            counts = F.col("again") | (F.rank().over(same.orderBy(F.asc_nulls_first("id"), "at")) > 1)
        repeated = runs.withColumn("counts", counts).where("counts").groupBy("id").agg(F.collect_list("at").alias("repeated"))
        # A left join, so that all joins read one shuffle of the texts; the next level skips documents without runs.
        searched, before = docs.join(repeated, "id", "left"), length
    return repeated


def drop_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, first_level: int = FIRST_LEVEL, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every document without the words of passages seen earlier: (id, n_words, n_removed, kept).

    A word goes if any ``window`` consecutive words around it also start earlier, in a document
    of smaller id or in its own; this is judged on the texts as given. Words are runs of
    anything but white space, and ``kept`` joins the others by one space. Windows count as equal
    if their 64-bit hashes are. Null texts have no words, and documents shorter than a window
    lose none. Rows of one id must have one text; a repeated row is no earlier copy of itself.
    Rows without an id are searched like one document before all others, and keep their words.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        out = []
        for text, starts in zip(texts, repeated, strict=True):
            words = (text.as_py() or "").encode().split()
            removed = np.zeros(len(words) + 1, dtype=np.int64)
            if starts.is_valid:
                at = starts.values.to_numpy()
                np.add.at(removed, at, 1)
                np.add.at(removed, at + window, -1)
            keep = np.cumsum(removed[:-1]) == 0
            kept = words if keep.all() else [words[k] for k in np.flatnonzero(keep).tolist()]
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    both = docs.join(repeated_windows(docs, window, first_level), "id", "left")
    return both.select("id", without("text", "repeated").alias("result")).select("id", "result.*")
