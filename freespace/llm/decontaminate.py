"""Benchmark passages in documents, by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document contains a window
only if it contains every word shingle of it, so the window's rarest shingle is enough to
find all candidates: shingles are ordered by how often they occur in the documents, and
only that one is joined. Each candidate must have room for the whole window around the
shingle, and is then compared with it word by word.

Documents are read twice, once to count and once to match. Both times a bitmap of fixed
size, made from the benchmark's shingles, keeps nearly all of their words out of the
shuffle. It lets some others through, more as the benchmark grows, which the joins drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from freespace.llm.storage import stored
from freespace.llm.words import LETTERS_DIGITS, Words, text_slices, window_hashes

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Bits of the bitmap, as a power of two: 4 MB for every task.
BITMAP_BITS = 25
_BUCKET_BITS = 15


def _texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def item_windows(items: DataFrame, window_words: int, id_col: str, text_col: str) -> DataFrame:
    """(item, words, window, shingles, size): every window of every item as text, with its shingles' hashes.

    A shingle has ``size`` words: SHINGLE_WORDS, or all of a shorter item.
    """
    kind = items.schema[id_col].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, out = Words(part.column("text"), LETTERS_DIGITS, lower=True), []
                hashes, data = words.hashes(), words.data.tobytes()
                for row, n in enumerate(words.count.tolist()):
                    first, size, length = int(words.first[row]), min(SHINGLE_WORDS, n), min(window_words, n)
                    shingles = window_hashes(hashes[first:first + n], size, size).view(np.int64).tolist() if n else []
                    texts = [data[a:b].decode() for a, b in zip(words.start[first:first + n], words.end[first:first + n], strict=True)]
                    out += [
                        (part.column("id")[row].as_py(), length, " ".join(texts[k:k + length]), shingles[k:k + length - size + 1], size)
                        for k in range(n - length + 1 if n else 0)
                    ]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in out], schema)

    schema = pa.schema([
        ("item", to_arrow_type(kind)), ("words", pa.int32()), ("window", pa.string()),
        ("shingles", pa.list_(pa.int64())), ("size", pa.int32()),
    ])
    return _texts(items, id_col, text_col).mapInArrow(
        cut, f"item {kind.simpleString()}, words int, window string, shingles array<long>, size int"
    ).distinct()


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bit for each of 2**BITMAP_BITS values of the hashes' low bits; gathered as at most 1,024 rows of 4 KB."""
    low = F.col("h").bitwiseAND((1 << BITMAP_BITS) - 1)
    rows = (
        hashes.groupBy(F.shiftright(low, _BUCKET_BITS).alias("bucket"))
        .agg(F.bitmap_construct_agg(low.bitwiseAND((1 << _BUCKET_BITS) - 1)).alias("bits")).collect()
    )
    out = np.zeros((1 << BITMAP_BITS - _BUCKET_BITS, 1 << _BUCKET_BITS - 3), dtype=np.uint8)
    for r in rows:
        out[r["bucket"]] = np.frombuffer(bytes(r["bits"]), dtype=np.uint8)
    return out.ravel()


def _in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    low = (hashes & np.uint64((1 << BITMAP_BITS) - 1)).astype(np.int64)
    return bitmap[low >> 3] >> (low & 7).astype(np.uint8) & 1 == 1


def _shingles_in(words: Words, hashes: np.ndarray, sizes: list[int], bitmap: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shingle size, the words where a shingle that the bitmap holds starts, and its hash."""
    left = words.left()
    for size in sizes:
        shingles = window_hashes(hashes, size, size)
        at = np.flatnonzero(_in_bitmap(bitmap, shingles) & (left[:len(shingles)] >= size))
        yield size, at, shingles[at].view(np.int64)


def _occurrences(docs: DataFrame, sizes: list[int], bitmap) -> DataFrame:
    """(h, n): how often each shingle in the bitmap occurs in the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, dtype=np.int64)]
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"), LETTERS_DIGITS, lower=True)
                found += [h for _, _, h in _shingles_in(words, words.hashes(), sizes, bitmap.value)]
            yield pa.record_batch(list(map(pa.array, np.unique(np.concatenate(found), return_counts=True))), names=["h", "n"])

    return docs.select("text").mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, sizes: list[int], bitmap, window_words: int) -> DataFrame:
    """Each document once without a shingle (h null), and once for each of its shingles in the bitmap.

    ``at`` is the shingle's first word in the document, ``around`` the words near it that a
    window holding it can reach, ``before`` how many of those stand before it.
    """
    fields = ["id", "n_words", "h", "at", "before", "around"]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"), LETTERS_DIGITS, lower=True)
                data, n = words.data.tobytes(), len(part)
                rows, hashes, places, before, around = [np.arange(n)], [None] * n, [np.zeros(n, dtype=np.int64)], [0] * n, [None] * n
                for size, at, h in _shingles_in(words, words.hashes(), sizes, bitmap.value):
                    row = words.row[at]
                    first = np.maximum(words.first[row], at - (window_words - size))
                    last = np.minimum(words.first[row + 1], at + window_words)
                    rows.append(row)
                    places.append(at - words.first[row])
                    hashes += h.tolist()
                    before += (at - first).tolist()
                    around += [
                        b" ".join([data[a:b] for a, b in zip(words.start[i:j].tolist(), words.end[i:j].tolist(), strict=True)]).decode()
                        for i, j in zip(first.tolist(), last.tolist(), strict=True)
                    ]
                rows = np.concatenate(rows)
                yield pa.record_batch([
                    part.column("id").take(pa.array(rows)), pa.array(words.count[rows].astype(np.int64)), pa.array(hashes, pa.int64()),
                    pa.array(np.concatenate(places)), pa.array(before, pa.int32()), pa.array(around, pa.string()),
                ], names=fields)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(match, f"id {kind}, n_words long, h long, at long, before int, around string")


def _window_in(around: Column, before: Column, offset: Column, words: Column) -> Column:
    """The words of a document where the window would lie."""
    return F.array_join(F.slice(F.split(around, " "), before - offset + 1, words), " ")


def benchmark_hits(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Per document, what it shares with the benchmark: (id, n_words, spans, items).

    Words are runs of ASCII letters (A-Z in lower case), digits and characters outside ASCII.
    A window is ``window_words`` consecutive words of an item, or all words of a shorter one.
    ``spans`` holds start and length of every occurrence of a window, in words, and ``items``
    the ids of the items with a window in the document, as sorted strings. Both are empty
    for a document without any, a null text, or an empty benchmark. Items without words or id
    match nothing and aren't named; rows of one id count as one item, and repeated documents
    as one document if they have the same id.
    """
    spark, docs = docs.sparkSession, _texts(docs, id_col, text_col)
    windows = stored(item_windows(items.where(F.col(item_col).isNotNull()), window_words, item_col, item_text_col), "windows")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    every = windows.select("*", F.posexplode("shingles").alias("offset", "h"))
    counts = _occurrences(docs, sizes, spark.sparkContext.broadcast(_bitmap(every)))
    # The necessary prefix of a window that must be found whole is its single rarest shingle.
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "h"))
    prefixes = stored(
        every.join(counts, "h", "left").groupBy("item", "window", "words").agg(rarest.alias("rare")).where("rare.n > 0")
        .select("item", "window", "words", "rare.offset", "rare.h"), "prefixes",
    )
    found = _candidates(docs, sizes, spark.sparkContext.broadcast(_bitmap(prefixes)), window_words).alias("d")
    p = prefixes.alias("p")
    fits = (F.col("d.before") >= F.col("p.offset")) & (F.col("d.at") - F.col("p.offset") + F.col("p.words") <= F.col("d.n_words"))
    same = _window_in(F.col("d.around"), F.col("d.before"), F.col("p.offset"), F.col("p.words")) == F.col("p.window")
    return (
        found.join(p, (F.col("d.h") == F.col("p.h")) & F.when(fits, same).otherwise(False), "left")
        .withColumn("span", F.when(F.col("p.words").isNotNull(), F.struct((F.col("d.at") - F.col("p.offset")).alias("start"), F.col("p.words").alias("words"))))
        .groupBy("id").agg(
            F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"),
            F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"),
        )
    )


def words_hit(spans: Column) -> Column:
    """How many words of a document lie inside any of its spans."""
    covered = F.transform(spans, lambda s: F.sequence(s["start"], s["start"] + s["words"] - 1))
    return F.size(F.array_distinct(F.flatten(covered))).cast("long")
