"""Periodic runs, packed token files and the audit of sources, against plain versions over small texts."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from freespace.llm import divergence, jobs, packed, repeats
from tests.llm.corpora import SCHEMA, documents, prose, row, ENGLISH

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# ---- periodic runs ---------------------------------------------------------------


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every lag's matches from end to end; of stretches found at several lags the smallest counts."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = lag
        while i < len(words):
            begin = i
            while i < len(words) and words[i] == words[i - lag]:
                i += 1
            length = i - begin + lag
            if i > begin and length >= max(12, 2 * lag):
                found.setdefault((begin - lag, length), lag)
            i += 1
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_text(rng: random.Random) -> list[str]:
    words = ["start"]
    while len(words) < rng.choice([10, 60, 200]):
        if rng.random() < 0.5:
            words += [str(rng.randrange(3)) for _ in range(rng.randrange(1, 9))]
        else:
            part = words[-rng.randrange(1, min(len(words), 40) + 1):]
            words += part * rng.randrange(1, 4) + part[:rng.randrange(len(part))]
    return words


def test_runs_equal_a_search_at_every_lag():
    rng = random.Random(3)
    texts = [repetitive_text(rng) for _ in range(800)]
    texts += [[], ["one"], ["la"] * 11, ["la"] * 12, ["la"] * 3000, (["a", "b"] * 16 + ["a"]) * 2, (["la"] * 90 + ["x"]) * 3 + ["y"] + ["la"] * 90]
    found = repeats.find_runs(pa.array([" ".join(t) for t in texts])).to_pylist()
    for words, result in zip(texts, found):
        runs = plain_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in result["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert result["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert result["n_words"] == len(words)


def test_long_periodic_texts_take_little_time_and_odd_ones_have_no_runs():
    long = " ".join(["la"] * 400_000)
    result = repeats.find_runs(pa.array([long, None, "", " \n\t", "é " * 12])).to_pylist()
    assert [r["runs"] for r in result[:4]] == [[{"start": 0, "length": 400_000, "period": 1}], [], [], []]
    assert [r["collapsed"] for r in result] == ["la", "", "", "", "é"]
    assert [r["n_words"] for r in result] == [400_000, 0, 0, 0, 12]


def test_report_on_periodic_passages(spark):
    docs = spark.createDataFrame([(1, "x " + "a b c " * 5 + "y"), (2, "none"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in jobs.periodic_passages(docs).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (1, 1, 15, 3, 5000)
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)
    assert rows[1].runs_sha256 != rows[2].runs_sha256 == rows[3].runs_sha256 == rows[3].collapsed_sha256
    assert jobs.periodic_passages(docs.limit(0)).count() == 0


# ---- packed token files ------------------------------------------------------------


@pytest.mark.parametrize("numbers", [[], [0], [5, 5, 5], [1, 2, 3], list(range(0, 100_000, 37)), [0] * 500 + [10**9]])
def test_ends_give_back_their_numbers(numbers):
    ends = packed.Ends.of(np.array(numbers, np.int64))
    ends = packed.Ends(**ends.parts())
    assert ends.all().tolist() == numbers
    assert [ends[i] for i in range(0, len(numbers), 7)] == numbers[::7]


def test_ends_take_little_space():
    numbers = np.cumsum(np.random.default_rng(1).integers(0, 1000, 50_000))
    parts = packed.Ends.of(numbers).parts()
    assert sum(len(parts[k]) for k in ("low", "high", "marks")) * 8 < 12 * len(numbers)


ODD_TEXTS = [
    "don't STOP I'LL 'S '' 12,3 x", "a<|endoftext|>b <|x|> <|ENDOFTEXT|>", "ÀÉß ÿ×÷ ½²³ µm", "İstanbul ſ \x1c á ́b ẞ",
    "日本語 テスト", None, "", " \n\t", "x\x0by\x85z w", "w" * 5000,
]


def test_encoder_equals_the_tokenizer():
    with open(WORD_TOKENIZER, encoding="utf-8") as f:
        encoder, tokenizer = packed.WordEncoder(f.read(), 1), Tokenizer.from_file(WORD_TOKENIZER)
    for text in ODD_TEXTS + [r[1] for r in documents()]:
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_packed_files_hold_all_documents_in_order(spark, scratch_dir):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    rows = [row(900 - i, text) for i, text in enumerate(ODD_TEXTS)] + documents() + [row(None, "no id"), row(10, "same id"), row(10, "same id")]
    packed.write_packed(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/packed", WORD_TOKENIZER, 1)
    found = packed.read_packed(spark, f"{scratch_dir}/packed").orderBy("start").collect()
    texts = defaultdict(Counter)
    for r in rows:
        texts[r[0]][tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1])] += 1
    place, held = 0, defaultdict(Counter)
    for doc in found:
        ids = np.frombuffer(doc.ids, "<u4").tolist()
        assert doc.start == place
        place += len(ids)
        held[doc.doc_id][tuple(ids)] += 1
    assert held == texts
    order = [-1 if doc.doc_id is None else doc.doc_id for doc in found]
    assert order == sorted(order)


def test_packed_files_of_an_empty_table(spark, scratch_dir):
    packed.write_packed(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/packed", WORD_TOKENIZER, 1)
    assert packed.read_packed(spark, f"{scratch_dir}/packed").count() == 0


# ---- audit of sources ----------------------------------------------------------------


def plain_divergence(rows: list[tuple]) -> tuple[set, set]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs, used = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower)))
        used[lang or "", source or ""].update(terms)
        docs[lang or ""].update(terms.keys())
    pairs, terms = set(), set()
    for lang in {lang for lang, _ in used}:
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        by_source = {s: shares(counts) for (where, s), counts in used.items() if where == lang}
        usual = shares(sum((c for (where, _), c in used.items() if where == lang), Counter()))
        for source, p in by_source.items():
            far = sorted((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode(), other) for other, q in by_source.items() if other != source)
            pairs |= {(lang, source, other, -value, i + 1) for i, (value, _, other) in enumerate(far)}
            more = sorted((-((p[t] - usual[t]) ** 2 // usual[t]), t.encode(), t) for t in kept if used[lang, source][t] and p[t] > usual[t])
            terms |= {(lang, source, t, -value, i + 1) for i, (value, _, t) in enumerate(more[:20])}
    return pairs, terms


def test_divergence_equals_a_plain_version(spark):
    rows = documents() + [row(700 + i, prose(ENGLISH[:9], 30, i) + " École ÉCOLE", "en", s) for i, s in enumerate(["a", "b", "d", "", None])]
    rows += [row(800, "once", "xx", "a"), row(801, None, "xx", "b")]
    pairs, terms = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), top_terms=20)
    assert {tuple(r) for r in pairs.collect()} == plain_divergence(rows)[0]
    assert {tuple(r) for r in terms.collect()} == plain_divergence(rows)[1]


def test_divergence_of_an_empty_table(spark):
    pairs, terms = divergence.source_divergence(spark.createDataFrame([], SCHEMA))
    assert pairs.count() == terms.count() == 0
