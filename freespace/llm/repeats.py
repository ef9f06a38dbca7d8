"""Periodic runs: stretches of a text that repeat the same few words, or pages of words, over and over.

Two words ``lag`` apart match when they are identical. Consecutive matches at one lag form a
diagonal, and a diagonal of at least ``lag`` matches is a run that repeats with that period.
Words are read in order while the match lengths of the open diagonals grow; one that ends long
enough is a run at once.

Comparing each word with all earlier ones would take quadratic time in texts such as "la la la".
So a diagonal is opened only where it starts, and only if the words that follow repeat for long
enough, which hashes of word windows tell beforehand. Nearly all texts open none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from freespace.llm.words import Words, mix, powers, text_slices

#: A run has at least this many words, and at least two periods.
SHORTEST_RUN = 12
_BASE = 0x9E3779B97F4A7C15
RUN_TYPE = "struct<start: long, length: long, period: long>"
RESULT_TYPE = f"struct<n_words: long, runs: array<{RUN_TYPE}>, collapsed: string>"


class _Windows:
    """Hashes of word windows of any length, from running sums over all words of a slice of texts."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(mix(hashes) * powers(_BASE, n), out=self._sums[1:])
        self._unshift = powers(pow(_BASE, -1, 1 << 64), n)

    def at(self, start: np.ndarray, length) -> np.ndarray:
        return (self._sums[start + length] - self._sums[start]) * self._unshift[start]


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of each range low[k]..high[k]-1, next to its k."""
    count = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(low)), count)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]


def _openings(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words at which a run's diagonal starts, in order, and its lag.

    A run of period q has max(12 - q, q) matches or more, hence equal windows q words apart.
    Lags are searched by length: those from n to 2n among equal windows of n words. There, equal
    windows at most n/2 apart belong to a shorter run, and all but its first continue its diagonals.
    """
    windows, n = _Windows(hashes), len(words)
    last = words.first[words.row + 1]
    starts, lags = [], []
    at, length, least = np.arange(n), SHORTEST_RUN // 2, 1
    while True:
        at = at[last[at] - at >= length]
        if not len(at):
            break
        key = mix(windows.at(at, length) + words.row[at].astype(np.uint64) * np.uint64(_BASE))
        order = np.argsort(key, kind="stable")
        key, at = key[order], at[order]
        equal = np.concatenate(([False], key[1:] == key[:-1], [False]))
        recurs = equal[1:] | equal[:-1]
        at, group = at[recurs], np.cumsum(~equal[:-1])[recurs]
        most = 2 * length - 1
        first = np.ones(len(at), dtype=bool)
        first[1:] = (group[1:] != group[:-1]) | (2 * (at[1:] - at[:-1]) > length)
        stretch = np.cumsum(first)
        place = group * (n + 2 * most + 2) + at + most
        heads = np.flatnonzero(first)
        k, earlier = _ranges(np.searchsorted(place, place[heads] - most), np.searchsorted(place, place[heads] - least, side="right"))
        m, later = _ranges(np.searchsorted(place, place[heads] + least), np.searchsorted(place, place[heads] + most, side="right"))
        inner = ~first[later]
        i, j = np.concatenate((heads[k], later[inner])), np.concatenate((earlier, heads[m][inner]))
        if least > 1:
            apart = stretch[i] != stretch[j]
            i, j = i[apart], j[apart]
        i, j = at[i], at[j]
        lag = i - j
        needed = np.maximum(SHORTEST_RUN - lag, lag)
        begins = (j == words.first[words.row[j]]) | (hashes[i - 1] != hashes[j - 1])
        fits = begins & (i + needed <= last[i])
        i, j, lag, needed = i[fits], j[fits], lag[fits], needed[fits]
        long_enough = windows.at(i, needed) == windows.at(j, needed)
        starts.append(i[long_enough])
        lags.append(lag[long_enough])
        length, least = (SHORTEST_RUN, SHORTEST_RUN) if least == 1 else (2 * length, 2 * length)
        at = np.sort(at)
    if not starts:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    starts, lags = np.concatenate(starts), np.concatenate(lags)
    order = np.lexsort((lags, starts))
    return starts[order], lags[order]


def _runs(words: list[int], opens: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """The runs of one text as (start, length, period), given where diagonals open, in order.

    Diagonals of one run at multiples of its period end with it and start where it starts; the
    smallest lag counts.
    """
    found, active, i, k = [], {}, 0, 0
    while active or k < len(opens):
        if not active:
            i = opens[k][0]
        while k < len(opens) and opens[k][0] == i:
            active[opens[k][1]] = 0
            k += 1
        ended = []
        for lag in active:
            if i < len(words) and words[i] == words[i - lag]:
                active[lag] += 1
            else:
                ended.append(lag)
        begun = set()
        for lag in sorted(ended):
            length = active.pop(lag) + lag
            if length >= max(SHORTEST_RUN, 2 * lag) and i - length not in begun:
                begun.add(i - length)
                found.append((i - length, length, lag))
        i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(text: bytes | None, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text joined by single spaces, each run cut to its first period."""
    words = (text or b"").split()
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def find_runs(texts: pa.Array) -> pa.Array:
    """For each text its number of words, its runs and its collapsed text."""
    counts, runs, collapsed = [], [], []
    for part in text_slices(pa.record_batch({"text": texts}), "text"):
        words = Words(part.column(0))
        hashes = words.hashes()
        starts, lags = _openings(words, hashes)
        bounds = np.searchsorted(starts, words.first)
        for r, text in enumerate(part.column(0).cast(pa.binary()).to_pylist()):
            begin, found = words.first[r], []
            if bounds[r] < bounds[r + 1]:
                mine = slice(bounds[r], bounds[r + 1])
                found = _runs(hashes[begin:words.first[r + 1]].tolist(), list(zip((starts[mine] - begin).tolist(), lags[mine].tolist())))
            runs.append([{"start": s, "length": n, "period": q} for s, n, q in found])
            collapsed.append(_collapsed(text, found))
        counts.append(words.count)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())],
        names=["n_words", "runs", "collapsed"],
    )


def periodic_runs(text: Column) -> Column:
    """struct<n_words, runs, collapsed> of a text column.

    Words are separated by white space. ``runs`` holds every longest stretch of at least 12 words
    and two periods, by start, then period; ``start`` is its first word, counted from 0.
    ``collapsed`` is the text with each run cut to its first period, its words joined by single
    spaces. A null, empty or blank text has no words, no runs and an empty collapsed text.
    """

    @F.arrow_udf(RESULT_TYPE)
    def runs(texts: pa.Array) -> pa.Array:
        return find_runs(texts)

    return runs(text.cast("string"))
