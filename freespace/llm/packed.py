"""Token ids of a corpus in packed files, ready for training, and back.

A file holds blocks of documents in the order of their ids. A block is the concatenation of its
documents' token ids, two bytes each if the vocabulary allows, and the places where documents
end. These ascending numbers are kept in Elias-Fano form: about two bits for each document plus
the bits of the mean document's length, with every 64th marker's place noted so that one
document is found without reading the others' ends.

The files are Parquet, one row for each block, so Spark writes them whole or not at all.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

BLOCK_BYTES = 1 << 23
BLOCK_DOCS = 1 << 16
_MARKERS = 64
#: How many words, and parts of words, of at most how many characters keep their ids.
_TEXTS_KEPT = 1 << 19
_LONGEST_KEPT = 64
#: A text of ASCII characters and the letters of Latin-1.
_PLAIN = re.compile(r"[\t\n\r\x20-\x7EÀ-ÖØ-öø-ÿ]*")


class Ends:
    """Ascending numbers in Elias-Fano form: ``low`` bits of each as they are, the rest as markers in a row of bits."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, marks: bytes):
        self.count, self.low_bits = count, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.marks = np.frombuffer(marks, "<u4")

    @classmethod
    def of(cls, numbers: np.ndarray) -> Ends:
        n = len(numbers)
        low_bits = max(0, int(numbers[-1] // n).bit_length() - 1) if n else 0
        low = (numbers[:, None] >> np.arange(low_bits)) & 1
        places = (numbers >> low_bits) + np.arange(n)
        high = np.zeros(places[-1] + 1 if n else 0, np.uint8)
        high[places] = 1
        packed = [np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes() for bits in (low, high)]
        return cls(n, low_bits, *packed, places[::_MARKERS].astype("<u4").tobytes())

    def parts(self) -> dict:
        return {"count": self.count, "low_bits": self.low_bits, "low": self.low.tobytes(), "high": self.high.tobytes(), "marks": self.marks.tobytes()}

    def _low(self, first: int, last: int) -> np.ndarray:
        start, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[start // 8:-(-end // 8)], bitorder="little")[start % 8:start % 8 + end - start]
        return bits.reshape(last - first, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        """Number i; reads the bits from the last noted marker before it to the next."""
        k = i // _MARKERS
        begin = int(self.marks[k]) // 8
        end = int(self.marks[k + 1]) // 8 + 1 if k + 1 < len(self.marks) else len(self.high)
        markers = np.flatnonzero(np.unpackbits(self.high[begin:end], bitorder="little")) + 8 * begin
        place = markers[np.searchsorted(markers, self.marks[k]) + i % _MARKERS]
        return ((int(place) - i) << self.low_bits) + int(self._low(i, i + 1)[0])

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return ((places - np.arange(self.count)) << self.low_bits) + self._low(0, self.count)


class _Remembered(dict):
    """Token ids as bytes for every text asked for; short texts are encoded but once while there is room."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self._encode(text)
        if len(text) <= _LONGEST_KEPT:
            if len(self) >= _TEXTS_KEPT:
                self.clear()
            self[text] = ids
        return ids


class WordEncoder:
    """Encodes texts part by part, for tokenizers that drop white space.

    ``end_id`` follows every text. Special tokens written in a text are encoded as the tokenizer
    does by default; none is added. Texts in common Latin letters are cut as the tokenizer cuts
    them, so that only its merges remain to be done; of other texts, it encodes every word.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        spaced = "one, two 3 \n\t four"
        if self._ids(spaced) != [i for word in spaced.split() for i in self._ids(word)]:
            raise ValueError("only tokenizers that drop white space can encode word by word")
        ids = max(self._tokenizer.get_vocab_size(), end_id + 1)
        self.id_bytes = 2 if ids <= 1 << 16 else 4
        self._id = [i.to_bytes(self.id_bytes, "little") for i in range(ids)]
        self._end = self._id[end_id]
        self._cut = self._pattern(json.loads(definition))
        self._merge, split = self._tokenizer.model.tokenize, self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._letters = {ord(c): "".join(part for part, _ in split(c)) for c in map(chr, range(0xC0, 0x100))}
        self._parts = _Remembered(self._part)
        self._words = _Remembered(lambda word: b"".join([self._id[i] for i in self._ids(word)]))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @staticmethod
    def _pattern(spec: dict) -> re.Pattern | None:
        """What the tokenizer cuts lower-cased texts of plain characters into, if it does so by one pattern."""
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        lowers = any(n["type"] == "Lowercase" for n in (spec["normalizer"] or {}).get("normalizers", []))
        if not lowers or [s["type"] for s in splits] != ["Split", "ByteLevel"] or splits[0]["behavior"] != "Removed" or not splits[0]["invert"]:
            return None
        return re.compile(splits[0]["pattern"]["Regex"].replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9"))

    def _part(self, part: str) -> bytes:
        return b"".join([self._id[token.id] for token in self._merge(part if part.isascii() else part.translate(self._letters))])

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if self._cut and "<|" not in text and _PLAIN.fullmatch(text):
            return b"".join(map(self._parts.__getitem__, self._cut.findall(text.lower()))) + self._end
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").replace("\t", " ").split(" "))) + self._end


@lru_cache(2)
def _encoder(definition: str, end_id: int) -> WordEncoder:
    """One encoder for all tasks that a Python process runs, with what it remembers."""
    return WordEncoder(definition, end_id)


def _pack(definition: Broadcast, end_id: int):
    """Sorted rows (doc_id, text) of a partition into blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, schema = _encoder(definition.value, end_id), TaskContext.get().partitionId(), None
        id_bytes, number, before, docs, ids, size = encoder.id_bytes, 0, 0, [], [], 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(i) for i in ids], dtype=np.int64) // id_bytes
            row = {
                "shard": shard, "block": number, "before": before, "n_ids": int(ends[-1]), "id_bytes": id_bytes,
                "doc_ids": docs, "ends": Ends.of(ends).parts(), "ids": b"".join(ids),
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            schema = schema or _block_schema(batch.schema.field("doc_id").type)
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                encoded = encoder.encode(text.as_py())
                if docs and (size + len(encoded) > BLOCK_BYTES or len(docs) == BLOCK_DOCS):
                    yield block()
                    number, before, docs, ids, size = number + 1, before + size // id_bytes, [], [], 0
                docs.append(doc)
                ids.append(encoded)
                size += len(encoded)
        if docs:
            yield block()

    return pack


_ENDS = "struct<count: long, low_bits: int, low: binary, high: binary, marks: binary>"


def _block_schema(doc_id: pa.DataType) -> pa.Schema:
    ends = pa.struct([("count", pa.int64()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("marks", pa.binary())])
    return pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()),
        ("doc_ids", pa.list_(doc_id)), ("ends", ends), ("ids", pa.binary()),
    ])


def write_packed(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the token ids of ``docs`` (doc_id, text) at ``path``, in ascending order of doc_id, each text's end marked by ``end_id``.

    A null text has only the end. Null ids come first; documents of one id are ordered by a hash
    of their text, and may be split over tasks. An empty table makes a table without blocks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    text = F.col("text").cast("string")
    order = ["doc_id", F.xxhash64("text"), "text"]
    blocks = f"shard int, block int, before long, n_ids long, id_bytes int, doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, ends {_ENDS}, ids binary"
    ordered = docs.select("doc_id", text.alias("text")).repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    ordered.mapInArrow(_pack(definition, end_id), blocks).write.parquet(path)


def _unpack(schema: pa.Schema):
    """Blocks into rows (shard, doc_id, place in the shard, ids)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ends = Ends(**block["ends"]).all()
                ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}").astype("<u4")
                starts = np.concatenate(([0], ends[:-1]))
                columns = [
                    pa.array(np.full(len(ends), block["shard"]), pa.int32()), pa.array(block["doc_ids"], schema.field("doc_id").type),
                    pa.array(block["before"] + starts), pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return unpack


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """The documents of packed files: doc_id, start (ids of all documents before) and ids (four bytes each).

    Only one number for each file part passes through a single task, to place the parts one after another.
    """
    blocks = spark.read.parquet(path)
    doc_type = blocks.schema["doc_ids"].dataType.elementType
    placed = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(placed), F.lit(0)).alias("base"))
    schema = pa.schema([("shard", pa.int32()), ("doc_id", to_arrow_type(doc_type)), ("place", pa.int64()), ("ids", pa.binary())])
    docs = blocks.mapInArrow(_unpack(schema), f"shard int, doc_id {doc_type.simpleString()}, place long, ids binary")
    return docs.join(F.broadcast(shards), "shard").select("doc_id", (F.col("base") + F.col("place")).alias("start"), "ids")
