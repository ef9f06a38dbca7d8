"""Token counts of whole texts for a byte-level BPE tokenizer, by its own vocabulary.

Most pieces that the tokenizer splits a text into are whole tokens of the vocabulary.
Which strings those are is proved once, by encoding every vocabulary string alone. Counting
then means splitting a text and looking its pieces up; only pieces that aren't whole tokens
go through the tokenizer's merges. A piece never reaches over a space that follows a word, so
the stretches between such spaces are counted alone, and each distinct one once.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections import Counter
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level tokenizers split text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space that follows a word: a piece ends before it, whatever comes next.
_AFTER_WORD = re.compile(r" (?<=\S )")
#: Any other space. Texts without one are cut at every space.
_AFTER_SPACE = re.compile(r" (?<!\S )")
#: How many stretches of at most how many characters keep their counts.
_STRETCHES_KEPT = 1 << 17
_LONGEST_KEPT = 64


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _unassigned() -> re.Pattern:
    """Characters without a category: Unicode versions differ in them, so the tokenizer must split those texts itself."""
    free = (c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Cn")
    runs = [[c for _, c in g] for _, g in groupby(enumerate(free), lambda x: x[1] - x[0])]
    return re.compile("[" + "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in runs) + "]")


class TokenCounter:
    """Counts tokens as the tokenizer with this JSON definition does, without tokens added around a text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        split = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("only byte-level BPE without normalizer or prefix space can be counted by vocabulary")
        if any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in their surroundings aren't supported")
        tokenizer = Tokenizer.from_str(definition)
        self._split, self._merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, added))) if added else None
        self._letters = _byte_letters()
        bytes_of = {letter: b for b, letter in enumerate(self._letters)}
        self.whole = set()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            if set(token) <= bytes_of.keys() and len(self._merge(token)) == 1:
                try:
                    self.whole.add(bytes(bytes_of[c] for c in token).decode())
                except UnicodeDecodeError:
                    pass  # part of a character: never a piece of its own
        self._unassigned = _unassigned()
        self._kept_spaced = lru_cache(_STRETCHES_KEPT)(self._spaced)

    def _merged(self, piece: str) -> int:
        return len(self._merge("".join(self._letters[b] for b in piece.encode())))

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or not self._unassigned.search(text):
            return PIECES.findall(text)
        return [text[a:b] for _, (a, b) in self._split(text)]

    def _stretch(self, text: str) -> int:
        return sum(n if piece in self.whole else n * self._merged(piece) for piece, n in Counter(self._pieces(text)).items())

    def _spaced(self, stretch: str) -> int:
        return self._stretch(" " + stretch)

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; a null text has none. Added tokens written in it count as one each."""
        parts = self._added.split(text or "") if self._added else [text or ""]
        total = len(parts) - 1
        for part in parts:
            first, *rest = _AFTER_WORD.split(part) if _AFTER_SPACE.search(part) else part.split(" ")
            total += self._stretch(first)
            for stretch, n in Counter(rest).items():
                total += n * (self._kept_spaced if len(stretch) <= _LONGEST_KEPT else self._spaced)(stretch)
        return total


_counters: dict[int, TokenCounter] = {}


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Tokens of a text column; 0 for a null or empty text.

    The driver reads the tokenizer's JSON file and sends its contents to the tasks, each
    of which builds its counter once.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        key = hash(definition.value)
        if key not in _counters:
            _counters[key] = TokenCounter(definition.value)
        return pa.array((_counters[key].count(t.as_py()) for t in texts), pa.int64())

    return count(text.cast("string"))
