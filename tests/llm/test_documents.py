"""Each document operator against a plain version over the same small texts."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from freespace.llm import decontaminate, language, licences, mixture, passages, quality, shards, simhash, tokens
from tests.llm.corpora import SCHEMA, documents, prose, row, ENGLISH

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="id"):
    return {r[key]: r for r in df.collect()}


def test_tokens_equal_the_tokenizer(spark, docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    more = [row(90, "newly assigned ౜� \U0001f9ff I'll  go\n\n now  x"), row(91, "don't" * 50)]
    both = docs.union(spark.createDataFrame(more, SCHEMA))
    found = both.select("text", tokens.token_count(spark, F.col("text"), path).alias("n")).collect()
    assert [r.n for r in found] == [len(tokenizer.encode(r.text or "", add_special_tokens=False)) for r in found]
    assert empty.select(tokens.token_count(spark, F.col("text"), path)).count() == 0


def test_tokens_of_odd_spacing_equal_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        counter = tokens.TokenCounter(f.read())
    tokenizer, rng = Tokenizer.from_file(path), random.Random(5)
    parts = [" ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u3000", "a", "the", "'s", "Don't", "1", "é", "\u0378", "?!", "中", "<|endoftext|>"]
    for text in ("".join(rng.choices(parts, k=rng.randrange(10))) for _ in range(5000)):
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False)), repr(text)


def test_benchmark_hits_equal_a_plain_search(spark, docs, empty):
    passage = prose(ENGLISH, 40, 2)
    rows = [(1, passage), (2, "Changed"), (2, None), (3, ""), (4, "é 12"), (None, "one"), (5, prose(ENGLISH, 25, 77)), (6, " ".join(passage.split()[3:15]))]
    items = spark.createDataFrame(rows, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {(i, tuple(words(t)[k:k + 10])) for i, t in rows if i is not None and words(t) for k in range(max(1, len(words(t)) - 9))}
    found = by_id(decontaminate.benchmark_hits(docs, items).withColumn("hit", decontaminate.words_hit(F.col("spans"))))
    assert len(found) == docs.count()
    for r in docs.collect():
        w, hit, named = words(r.text), set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    named.add(str(item))
        assert (found[r.doc_id].n_words, found[r.doc_id].hit, found[r.doc_id]["items"]) == (len(w), len(hit), sorted(named))
    assert decontaminate.benchmark_hits(docs, items.limit(0)).where("size(spans) > 0").count() == 0
    assert decontaminate.benchmark_hits(empty, items).count() == 0


def plain_fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_comparisons(docs, empty):
    found = by_id(simhash.near_duplicates(docs))
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {i: r.component_id for i, r in found.items()} == group
    assert found[11].component_id == 10 and found[31].component_id == 30
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("bits", range(8))
def test_fingerprints_in_reach_share_a_byte_group(bits):
    from itertools import combinations

    groups = [set(g) for g in simhash.byte_groups(bits)]
    assert all(any(g <= set(same) for g in groups) for same in combinations(range(8), 8 - bits))


def test_chains_of_links_end_in_one_component(spark):
    from freespace.llm.components import connected_components

    links = spark.createDataFrame([(k, k + 1) for k in range(100, 140)] + [(7, 3), (3, 7), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 100 for k in range(101, 141)} | {7: 3}


def test_language_of_unseen_texts(docs, empty):
    profiles = language.learn_profiles(docs.where("doc_id < 60"))
    found = by_id(docs.select("doc_id", "lang", language.language_of(F.col("text"), profiles).alias("found")), "doc_id")
    assert all(r.found.lang == r.lang for i, r in found.items() if i >= 60)
    assert {found[i].found.lang for i in (30, 31, 32, 35)} == {language.UNKNOWN}
    assert all(0 <= r.found.score <= 1 for r in found.values())
    nothing = language.learn_profiles(empty)
    assert {r[0].lang for r in docs.select(language.language_of(F.col("text"), nothing)).collect()} == {language.UNKNOWN}


def test_shards_have_equal_bytes_and_gapless_slots(spark, empty):
    rows = [row(k, prose(ENGLISH, 20 + k % 50, k)) for k in range(900)] + [row(1000 + k, "one text that a third of all rows repeat") for k in range(450)]
    rows += [row(2000, None), row(2001, ""), row(2001, "")]
    dealt = shards.deal_into_shards(spark.createDataFrame(rows, SCHEMA)).select("*", "place.*").toPandas()
    size = dealt.text.fillna("").str.len() + 1
    sums = size.groupby(dealt.shard).sum()
    assert len(dealt) == len(rows) and sorted(sums.index) == list(range(8))
    assert (sums - size.sum() / 8).abs().max() <= 2 * size.max()
    assert all(sorted(s) == list(range(len(s))) for _, s in dealt.groupby("shard").slot)
    assert shards.deal_into_shards(empty).count() == 0


def test_mixture_meets_targets(spark, docs, empty):
    rows = [row(k, prose(ENGLISH, 5 + k % 40, k), source=[None, "a", "b", "b2", "ç", "é"][k % 6 if k % 5 else 1]) for k in range(1500)]
    df = spark.createDataFrame(rows, SCHEMA)
    mixed = mixture.mix_sources(df).select("doc_id", "source", "text", "mix.*").toPandas()
    assert (mixed["size"] == mixed.text.map(lambda t: len(WORD.findall(t)))).all() and mixed.copies.between(0, 3).all()
    sizes = mixed.groupby("source", dropna=False)["size"].sum()
    names = sorted(s for s in sizes.index if isinstance(s, str)) + [s for s in sizes.index if not isinstance(s, str)]
    size, weight = [float(sizes[sizes.index.isna()].iloc[0] if not isinstance(s, str) else sizes[s]) for s in names], [(5, 2, 1)[k % 3] for k in range(len(names))]
    full = set()
    while True:
        rest = sum(size) - sum(3 * size[k] for k in full)
        target = [3 * s if k in full else rest * weight[k] / sum(w for j, w in enumerate(weight) if j not in full) for k, s in enumerate(size)]
        over = {k for k, s in enumerate(size) if target[k] > 3 * s + 1e-6}
        if not over:
            break
        full |= over
    for name, wanted in zip(names, target, strict=True):
        own = mixed[mixed.source.isna()] if not isinstance(name, str) else mixed[mixed.source == name]
        assert own.target.iloc[0] == pytest.approx(wanted)
        assert abs((own["size"] * own.copies).sum() - wanted) <= 3
    again = mixture.mix_sources(df.repartition(5)).select("doc_id", "mix.copies").toPandas()
    assert dict(again.itertuples(index=False)) == dict(mixed[["doc_id", "copies"]].itertuples(index=False))
    assert mixture.mix_sources(docs).count() == docs.count() and mixture.mix_sources(empty).count() == 0


def test_documents_are_taken_by_their_own_odds(spark):
    # Made-up texts of 2, 10 or 50 words; source a has more words than wanted, source b too few.
    rows = [row(k, "w " * (2, 10, 50)[k % 3], source="a" if k % 4 else "b") for k in range(12000)]
    mixed = mixture.mix_sources(spark.createDataFrame(rows, SCHEMA), weights=(1, 1)).select("source", "mix.*").toPandas()
    means = mixed.groupby(["source", "size"]).agg({"copies": "mean", "expected": ["min", "max"]})
    assert (means["expected"]["min"] == means["expected"]["max"]).all()
    assert (means["copies"]["mean"] - means["expected"]["min"]).abs().max() < 0.06
    for source in "ab":
        odds = means["expected"]["min"][source].tolist()
        assert odds == sorted(odds) and odds[0] < 0.75 * odds[2]
    words = (mixed["size"] * mixed["expected"]).groupby(mixed["source"]).sum()
    assert words.to_dict() == pytest.approx(mixed.groupby("source")["target"].first().to_dict())


def test_long_lists_of_fingerprints_lose_no_link(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 8, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(600)], dtype=np.uint64)
    prints = np.unique(np.resize(centres, 600) ^ flips)
    rows = [(k, int(p)) for k, p in enumerate(prints.view(np.int64))]
    df = spark.createDataFrame(rows, "id long, fingerprint long")
    for max_bits in (2, 4):
        expected = {k: k for k, _ in rows}
        for a, b in zip(*np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= max_bits, 1)), strict=True):
            old, new = expected[int(b)], expected[int(a)]
            expected = {k: min(old, new) if c in (old, new) else c for k, c in expected.items()}
        links = simhash.fingerprint_links(df, max_bits, long_list=5)
        found = {k: k for k in expected} | {r.node: r.component for r in simhash.connected_components(links).collect()}
        assert found == expected


def test_light_groups_of_copies_share_a_shard(spark):
    # Made-up texts in 300 groups of 20 copies; each holds less than a hundredth of a shard.
    rows = [row(k, f"text {k % 300:04d}") for k in range(6000)]
    dealt = shards.deal_into_shards(spark.createDataFrame(rows, SCHEMA), 2).select("text", "place.shard").toPandas()
    assert (dealt.groupby("text")["shard"].nunique() == 1).all()
    assert dealt["shard"].value_counts().min() >= 2960


def test_statistics_equal_plain_counts(spark, docs):
    more = spark.createDataFrame([row(90, "# a\n# a\n\n  \n# b é|é é|é é|é é|é"), row(91, "x y z x y z x\nx y z")], SCHEMA)
    for r in docs.union(more).select("text", quality.text_statistics(F.col("text")).alias("s")).collect():
        text = r.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(3)}
        assert tuple(r.s) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated)
        )


def test_rules_find_held_out_bad_documents(spark):
    # Made-up statistics: bad documents have many symbols, or short words in long lines.
    def stats(k):
        kind = k % 4
        return (100 + k % 90, (220 if kind == 1 else 500) + k % 50, 60 + k % 9 if kind == 0 else k % 5, 3 if kind == 1 else 20, 0, k % 7, kind < 2)

    df = spark.createDataFrame([stats(k) for k in range(2000)], ", ".join(f"{s} long" for s in quality.STATISTICS) + ", bad boolean")
    rules = quality.learn_decision_list(df.limit(1000))
    assert rules
    wrong = df.withColumn("found", quality.verdict(rules).isNotNull()).where("found != bad").count()
    assert wrong <= 20
    assert quality.learn_decision_list(df.where("bad")) == [] and quality.learn_decision_list(df.limit(0)) == []
    assert df.where(quality.verdict([]).isNotNull()).count() == 0


def test_licence_notices(spark, docs):
    long = licences.NOTICES["MIT"][2]
    rows = [
        (1, "Some text.\nReleased under the MIT License.\nMore text."), (2, long.replace(" of ", "\nof ")), (3, "under the license of the sea"),
        (4, "Licensed under CC BY-NC 4.0"), (5, None), (6, "intro\n\n" + long.replace("software", "program", 1)), (7, "license " * 5000),
    ]
    found = {r.i: [x.licence for x in r.n] for r in spark.createDataFrame(rows, "i long, text string").select("i", licences.licence_notices(F.col("text")).alias("n")).collect()}
    assert found[1] == ["MIT"] and set(found[2]) == {"MIT"} and found[3] == found[5] == found[7] == [] and "CC-BY-NC-4.0" in found[4] and "MIT" in found[6]
    assert docs.where(F.size(licences.licence_notices(F.col("text"))) > 0).count() == 0


def test_licence_notices_within_sentences(spark):
    around, long = prose(ENGLISH, 300, 1), licences.NOTICES["MIT"][2]
    rows = [
        ("MIT", "This project is licensed under the MIT License."), ("MIT", "Copyright (c) 2024 Jane Doe. Released under the MIT License."),
        ("MIT", f"{around} {long.replace('sublicense', 'or sublicense')} {around}"), ("MIT", f"{around} {long} {around} " * 40),
        ("CC-BY-NC-4.0", f"{around} licensed under CC BY-NC 4.0 {around}"), ("CC-BY-NC-ND-4.0", f"{around} licensed under CC BY-NC-ND 4.0 {around}"),
        ("GPL-3.0", f"{around} it is licensed under the GNU General Public License, version 3, {around}"),
        (None, f"{around} licensed under the terms of the shop {around}"),
    ]
    found = spark.createDataFrame(rows, "licence string, text string").select("licence", F.array_max(licences.licence_notices(F.col("text")))["licence"].alias("best"))
    assert [r.best for r in found.collect()] == [r[0] for r in rows]


@pytest.mark.parametrize("first", [5, 10, 20])
def test_repeated_passages_equal_a_plain_search(docs, empty, first):
    found, seen = by_id(passages.drop_repeated_passages(docs, first_level=first)), set()
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        words = WORD.findall(r.text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[r.doc_id].n_words, found[r.doc_id].n_removed) == (len(words), len(gone))
        assert hashlib.sha256(found[r.doc_id].kept.encode()).digest() == hashlib.sha256(kept.encode()).digest()
    assert passages.drop_repeated_passages(empty).count() == 0


def test_a_repeated_row_is_no_earlier_copy(spark):
    text = prose(ENGLISH, 50, 1)
    found = passages.drop_repeated_passages(spark.createDataFrame([row(1, text), row(1, text), row(2, text)], SCHEMA)).collect()
    assert sorted((r.id, r.n_removed) for r in found) == [(1, 0), (1, 0), (2, 50)]
