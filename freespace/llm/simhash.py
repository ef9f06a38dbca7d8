"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a document's word shingles in 64 bits, so that similar texts
differ in few bits. Two fingerprints that differ in k bits agree in at least 8 - k of
their 8 bytes, at the same positions. So fingerprints are filed under their positional
bytes, and only fingerprints filed together are compared: first by how many positional
bytes they share, then, if those reach the guaranteed number, by their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freespace.llm.components import connected_components
from freespace.llm.storage import stored

HASH_SEED = 42
#: Lists with more fingerprints than this are filed again under one more byte.
LONG_LIST = 1000
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 without words.

    Words are runs of anything but white space, with A-Z in lower case. A text of fewer
    words than a shingle is one shingle. A bit is set if it is set in more than half of
    the shingles' XXH64 hashes, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _CHUNK):
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK], strict=True)]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every document; a null or wordless text has fingerprint 0."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col).cast("string")).alias("fingerprint"))


def byte_groups(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions of which any two fingerprints within ``max_bits`` share one in full.

    Such fingerprints agree in some 8 - max_bits positions. Up to 4 bits, three positions
    each are enough: with the 8 positions in three rings, every four positions hold three
    that lie in one ring, or two in one ring and one in the next. So 20 lists replace the
    70 of all fours, and a list by three bytes is 65,536 times shorter than one by one byte.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be between 0 and 7: beyond that, no byte need agree")
    if max_bits > 4:
        return list(combinations(range(8), 8 - max_bits))
    ring = [0, 0, 0, 1, 1, 1, 2, 2]
    inside = lambda r: len(set(r)) == 1 or any(r.count(k) == 2 and r.count((k + 1) % 3) == 1 for k in range(3))
    return [c for c in combinations(range(8), 3) if inside([ring[p] for p in c])]


def linked(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of one list that are within ``max_bits``, over chains.

    Each fingerprint is compared only with those not reached yet, and linked to where its
    chain began: a dense group costs little more than one comparison for each member, and
    gives one link for each, not one for each pair.
    """
    rest, out = np.arange(len(prints)), []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            differ = prints[rest] ^ prints[frontier.pop()]
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= 8 - max_bits
            near[near] = np.bitwise_count(differ[near]) <= max_bits
            reached, rest = rest[near], rest[~near]
            frontier += reached.tolist()
            out += [(int(ids[root]), int(ids[r])) for r in reached]
    return out


def _mask(positions: Iterable[int]) -> int:
    """The bits of these byte positions as a signed 64-bit integer."""
    mask = sum(0xFF << 8 * p for p in positions)
    return mask - ((mask >> 63) << 64)


def fingerprint_links(prints: DataFrame, max_bits: int, long_list: int = LONG_LIST) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints, enough to connect all within ``max_bits``.

    ``prints`` has one row for each distinct fingerprint. It is filed under each group of
    positional bytes; lists of one entry are dropped before any comparison. Up to 4 bits, linked
    fingerprints share at least one byte beside those of their list. So a list of more than ``long_list``
    is filed again under each further byte, which spreads it over tasks and loses no link.
    """

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def compare(filed: pa.Array) -> pa.Array:
        values, ends = filed.flatten(), np.cumsum(filed.value_lengths().to_numpy(zero_copy_only=False))
        bits = values.field("fingerprint").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        ids = values.field("id").to_numpy(zero_copy_only=False)
        links = [linked(bits[a:b], ids[a:b], max_bits) for a, b in zip([0, *ends[:-1]], ends, strict=True)] if len(ends) else []
        return pa.array([[{"a": a, "b": b} for a, b in x] for x in links], pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    groups = byte_groups(max_bits)
    masks = [[_mask({*group, p}) for p in range(8) if p not in group] for group in groups]
    keys = [F.struct(F.lit(n).alias("list"), F.lit(-1).alias("further"), F.col("fingerprint").bitwiseAND(F.lit(_mask(g))).alias("bytes")) for n, g in enumerate(groups)]
    filed = prints.select(F.explode(F.array(*keys)).alias("key"), F.struct("fingerprint", "id").alias("entry"))
    if len(groups[0]) < 8 - max_bits:
        long = stored(filed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > long_list), "long-lists")
        further = F.transform(F.get(F.array(*(F.array(*map(F.lit, m)) for m in masks)), F.col("key.list")), lambda mask, n: F.struct(
            F.col("key.list").alias("list"), n.alias("further"), F.col("entry.fingerprint").bitwiseAND(mask).alias("bytes"),
        ))
        filed = filed.join(long, "key", "left").select(F.explode(F.when(F.col("n").isNull(), F.array("key")).otherwise(further)).alias("key"), "entry")
    return (
        filed.groupBy("key").agg(F.collect_list("entry").alias("filed"))
        .where(F.size("filed") > 1)
        .select(F.explode(compare("filed")).alias("link")).select("link.a", "link.b")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates: (id, fingerprint, component_id).

    Documents link when their fingerprints differ in at most ``max_bits`` bits, and groups
    hold all that links reach. ``component_id`` is the smallest id of the group. Equal
    fingerprints are merged first, so copies cost one row each and no comparison. Null and
    wordless texts have fingerprint 0 and group like any other. A row without an id gets its
    fingerprint's group; a group of such rows alone has a null component. Repeated rows stay.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    links = fingerprint_links(first.where("id is not null"), max_bits)
    groups = connected_components(links).withColumnRenamed("node", "id")
    component = first.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(component, "fingerprint").select("id", "fingerprint", "component_id")
