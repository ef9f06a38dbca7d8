"""Language of a text by rank-order profiles of its most frequent character n-grams.

A language's profile lists the n-grams of 1 to 3 characters that are most frequent in
its labelled texts, most frequent first. A text is given the language whose profile
orders the text's own most frequent n-grams most alike: the out-of-place distance adds
up how many places each n-gram has moved, and the full length for those missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PROFILE_SIZE = 1000
TEXT_GRAMS = 400
UNKNOWN = "und"
_PIECE = 1 << 20

_letters = np.zeros(0, dtype=bool)


def _is_letter(points: np.ndarray) -> np.ndarray:
    global _letters
    if not len(_letters):
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return _letters[points]


def _grams(text: str) -> np.ndarray:
    """Codes of every n-gram of 1 to 3 characters within the words of a text, word ends included.

    Words are runs of letters in lower case, with a gap (code 0) on either side. An n-gram
    is its characters' code points, 21 bits each.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    points = np.concatenate(([0], np.where(_is_letter(points), points, 0), [0]))
    points = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
    if len(points) < 3:
        return np.zeros(0, dtype=np.int64)
    one, two = points[1:], points[:-1] << 21 | points[1:]
    three = two[:-1] << 21 | points[2:]
    return np.concatenate((one[one != 0], two, three[points[1:-1] != 0]))


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text and how often each occurs; long texts are counted in pieces."""
    text = text or ""
    codes, counts = np.unique(_grams(text[:_PIECE]), return_counts=True)
    for at in range(_PIECE, len(text), _PIECE):
        more, n = np.unique(_grams(text[at:at + _PIECE]), return_counts=True)
        codes, where = np.unique(np.concatenate((codes, more)), return_inverse=True)
        counts = np.bincount(where, np.concatenate((counts, n))).astype(np.int64)
    return codes, counts


def learn_profiles(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", size: int = PROFILE_SIZE,
) -> DataFrame:
    """(lang, gram, place): each language's ``size`` most frequent n-grams, from place 0.

    Learns from every row with a language and a text; equally frequent n-grams are placed
    by code. Each task sums up its rows' counts by language, so only those sums are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = batch.column("text")
            for lang in sorted(set(langs)):
                codes, counts = [], []
                for row in np.flatnonzero(langs == lang):
                    c, n = gram_counts(texts[row].as_py())
                    codes.append(c)
                    counts.append(n)
                codes, where = np.unique(np.concatenate(codes), return_inverse=True)
                total = np.bincount(where, np.concatenate(counts), len(codes)).astype(np.int64)
                yield pa.record_batch([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(total)], names=["lang", "gram", "n"])

    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (
        labelled.mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("nth", F.row_number().over(order))
        .where(F.col("nth") <= size)
        .select("lang", "gram", (F.col("nth") - 1).alias("place"))
    )


class Profiles:
    """Every language's places as one matrix: a row for each n-gram, a column for each language."""

    def __init__(self, rows: list, size: int = PROFILE_SIZE):
        self.size = size
        self.langs = sorted({r["lang"] for r in rows})
        self.grams = np.array(sorted({r["gram"] for r in rows}), dtype=np.int64)
        self.places = np.full((len(self.grams) + 1, len(self.langs)), size, dtype=np.int32)
        for r in rows:
            self.places[np.searchsorted(self.grams, r["gram"]), self.langs.index(r["lang"])] = r["place"]

    def identify(self, text: str | None) -> tuple[str, float]:
        codes, counts = gram_counts(text)
        if not len(codes) or not self.langs:
            return UNKNOWN, 0.0
        top = np.lexsort((codes, -counts))[:TEXT_GRAMS]
        at = np.searchsorted(self.grams, codes[top])
        known = np.append(self.grams, -1)[at] == codes[top]
        places = self.places[np.where(known, at, len(self.grams))]
        # A gram no profile has tells nothing; one that a profile lacks counts as moved the full length.
        moved = np.where(places == self.size, self.size, np.abs(places - np.arange(len(top))[:, None]))
        distance = moved.sum(axis=0)
        best = int(distance.argmin())
        return self.langs[best], float(1 - distance[best] / (self.size * len(top)))


def language_of(text, profiles: DataFrame, size: int = PROFILE_SIZE):
    """A column of struct<lang, score> for the text column ``text``.

    ``score`` is 1 for a text whose n-grams all keep their places and 0 for one that shares
    none with the profile. A null text or one without a letter is `und` with score 0; so is
    every text if nothing was learned. Equal distances go to the first language by name.
    ``profiles`` (as ``learn_profiles`` gives them) hold ``size`` n-grams for each language
    and are sent to every task.
    """
    known = profiles.sparkSession.sparkContext.broadcast(Profiles(profiles.collect(), size))

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [known.value.identify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], names=["lang", "score"]
        )

    return identify(text.cast("string"))
