"""Quality rules: word statistics, and ordered threshold rules learned from labels.

A decision list is learned by sequential covering. Each rule is a conjunction of thresholds
that grows by the one that best tells bad from good documents, and is then pruned on rows it
didn't grow on. Rows it covers are set aside and the next rule is learned from the rest. The
list becomes one conditional expression, so applying it needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freespace.llm.words import NON_SPACE, Words, mix, text_slices, window_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

_NOT_NEWLINE = np.ones(256, dtype=bool)
_NOT_NEWLINE[ord("\n")] = False
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_BEGINS_CHARACTER = np.ones(256, dtype=bool)
_BEGINS_CHARACTER[0x80:0xC0] = False


def _per_row(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many marks lie between each two edges."""
    return np.diff(np.concatenate(([0], np.cumsum(marks)))[edges])


def _within_rows(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal contents of one row."""
    return mix(hashes + (row.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _statistics(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts, NON_SPACE)
    visible = NON_SPACE[words.data]
    lines = Words(texts, _NOT_NEWLINE)
    seen = np.concatenate(([0], np.cumsum(visible)))
    written = seen[lines.end] > seen[lines.start]
    _, earliest = np.unique(_within_rows(lines.hashes(), lines.row)[written], return_index=True)
    repeats = np.ones(int(written.sum()), dtype=bool)
    repeats[earliest] = False
    again = np.zeros(len(lines), dtype=bool)
    again[written] = repeats

    windows = window_hashes(words.hashes(), REPEAT_WINDOW)
    whole = np.flatnonzero(words.left()[:len(windows)] >= REPEAT_WINDOW)
    _, same, times = np.unique(_within_rows(windows[whole], words.row[whole]), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), dtype=bool)
    for k in range(REPEAT_WINDOW):
        covered[whole[times[same] > 1] + k] = True
    return [
        words.count, _per_row(visible & _BEGINS_CHARACTER[words.data], words.offsets), _per_row(_IS_SYMBOL[words.data], words.offsets),
        _per_row(written, lines.first), _per_row(again, lines.first), _per_row(covered, words.first),
    ]


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text; all 0 for a null or empty one.

    Words are runs of anything but white space. ``word_chars`` counts their characters,
    ``n_lines`` the lines with a word, ``n_dup_lines`` those that equal an earlier one,
    ``n_repeat_words`` the words inside a three-word sequence that the text holds twice or more.
    """

    @F.arrow_udf("struct<" + ",".join(f"{name}:long" for name in STATISTICS) + ">")
    def count(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts], names=["text"])
        parts = [_statistics(part.column("text")) for part in text_slices(batch, "text")] or [[np.zeros(0)] * len(STATISTICS)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts, strict=True)], names=list(STATISTICS))

    return count(text.cast("string"))


def fails_basics(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short to judge, or more than half of it repeats."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


#: What rules may test, as expressions over the statistics.
FEATURES = {
    "n_words": "n_words",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def holds(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        x = columns[self.feature]
        return x > self.value if self.above else x <= self.value

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.value!r}D"


Rule = tuple[Threshold, ...]


def _covers(rule: Rule, columns: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(n, dtype=bool), *(t.holds(columns) for t in rule)])


def _gain(bad: np.ndarray, good: np.ndarray, bad_before: int, good_before: int) -> np.ndarray:
    """Bad rows that stay covered, times what the purity among covered rows gains in bits."""
    purity = np.log2(np.maximum(bad, 1e-9) / np.maximum(bad + good, 1))
    return bad * (purity - np.log2(bad_before / (bad_before + good_before)))


def _grow(columns: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    rule: Rule = ()
    covered = np.ones(len(bad), dtype=bool)
    while (~bad[covered]).any():
        best = (1e-6, None)
        n_bad, n_good = int(bad[covered].sum()), int((~bad[covered]).sum())
        for name, x in columns.items():
            order = np.argsort(x[covered], kind="stable")
            values, is_bad = x[covered][order], bad[covered][order]
            cut = np.flatnonzero(np.diff(values) > 0)
            below_bad, below_good = np.cumsum(is_bad)[cut], np.cumsum(~is_bad)[cut]
            for above, b, g in ((False, below_bad, below_good), (True, n_bad - below_bad, n_good - below_good)):
                if len(cut) and (gain := _gain(b, g, n_bad, n_good)).max() > best[0]:
                    at = cut[int(gain.argmax())]
                    best = (float(gain.max()), Threshold(name, above, float((values[at] + values[at + 1]) / 2)))
        if best[1] is None:
            break
        rule += (best[1],)
        covered &= best[1].holds(columns)
    return rule


def _worth(rule: Rule, columns: dict[str, np.ndarray], bad: np.ndarray) -> float:
    covered = _covers(rule, columns, len(bad))
    return (bad[covered].sum() - (~bad[covered]).sum()) / max(covered.sum(), 1)


def learn_decision_list(
    labelled: DataFrame, bad_col: str = "bad", max_rows: int = 100_000, min_precision: float = 0.9, max_rules: int = 20, seed: int = 0,
) -> list[Rule]:
    """Ordered rules that find bad documents, learned from rows of statistics and a boolean label.

    At most ``max_rows`` labelled rows are used, picked by a hash of their statistics, so the
    driver holds a bounded sample. Two thirds grow the rules, the others prune them. Learning
    ends at the first rule that is right less often than ``min_precision`` on the pruning rows:
    doubtful documents are kept. No bad or no good rows: no rules.
    """
    picked = labelled.select(*STATISTICS, F.col(bad_col).alias("_bad")).where("_bad is not null").orderBy(F.xxhash64(*STATISTICS), "_bad").limit(max_rows)
    rows = picked.selectExpr(*(f"double({sql}) as {name}" for name, sql in FEATURES.items()), "_bad").toPandas()
    bad = rows.pop("_bad").to_numpy(dtype=bool)
    columns = {name: rows[name].to_numpy(dtype=float) for name in FEATURES}
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), dtype=bool), []
    while len(rules) < max_rules:
        grow, prune = growing & left, ~growing & left
        if not bad[grow].any() or bad[grow].all() or not bad[prune].any():
            break
        rule = _grow({k: v[grow] for k, v in columns.items()}, bad[grow])
        held = {k: v[prune] for k, v in columns.items()}
        if not rule:
            break
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: _worth(r, held, bad[prune]))
        covered = _covers(rule, held, int(prune.sum()))
        if not covered.any() or bad[prune][covered].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, columns, len(bad))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that finds a row of statistics bad, or null."""
    whens = " ".join(f"when {' and '.join(t.sql() for t in rule)} then {n}" for n, rule in enumerate(rules, 1))
    return F.expr(f"case {whens} end") if rules else F.lit(None).cast("int")
