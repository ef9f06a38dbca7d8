"""The corpus pipeline over small tables."""

import corpus_pipeline
from tests.llm.corpora import ENGLISH, FRENCH, SCHEMA, documents, prose, row


def test_stages_take_effect(spark, scratch_dir):
    docs = spark.createDataFrame(documents(), SCHEMA)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, prose(ENGLISH, 40, 2))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == SCHEMA.replace(",", "").split()[::2]
        kept[name] = {r.doc_id for r in docs.collect()}
    every = {r[0] for r in documents()}
    assert every - kept["language"] == {30, 31, 32, 35}
    assert {11, 13} & kept["near duplicates"] == set() and 10 in kept["near duplicates"]
    assert kept["near duplicates"] - kept["decontamination"] == {21, 22, 23}
    out = corpus_pipeline.run(spark, scratch_dir)
    assert out.columns[-2:] == ["shard", "slot"] and {r.doc_id for r in out.collect()} <= kept["decontamination"]


def test_repeated_rows_and_missing_ids(spark, scratch_dir):
    passage, other, third = prose(ENGLISH, 40, 2), prose(ENGLISH, 80, 7), prose(FRENCH, 80, 8)
    rows = [row(1, other), row(1, other), row(None, other), row(None, third), row(None, third), row(None, passage)]
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = corpus_pipeline.one_of_near_duplicates(spark, docs, scratch_dir)
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted([(1, other), (0, third), (0, passage)])
    docs = corpus_pipeline.without_benchmark(spark, docs, scratch_dir)
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted([(1, other), (0, third)])


def test_unlabelled_texts_stay(spark, scratch_dir):
    for lang in (None, "und"):
        docs = spark.createDataFrame([row(1, "one text", lang), row(2, "été", lang), row(3, "12 !", lang), row(4, None, lang)], SCHEMA)
        assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, scratch_dir).collect()} == {1, 2}


def test_texts_that_share_an_id_are_judged_alone(spark, scratch_dir):
    passage, clean, other = prose(ENGLISH, 40, 2), prose(FRENCH, 80, 8), prose(ENGLISH, 80, 7)
    docs = spark.createDataFrame([row(1, other), row(2, other), row(2, clean), row(3, passage), row(3, clean + " fin")], SCHEMA)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs.where("doc_id < 3"), scratch_dir)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, other), (2, clean)]
    kept = corpus_pipeline.without_benchmark(spark, docs.where("doc_id = 3"), scratch_dir)
    assert [(r.doc_id, r.text) for r in kept.collect()] == [(3, clean + " fin")]


def test_columns_of_documents_stay_as_they_are(spark, scratch_dir):
    names = ["mix", "place", "shard", "slot", "_source", "_rank"]
    docs = spark.createDataFrame(documents(), SCHEMA).selectExpr("*", *(f"concat('{n}', doc_id) AS {n}" for n in names))
    for stage in (corpus_pipeline.mixed_sources, corpus_pipeline.sharded):
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns[:len(docs.columns)] == docs.columns
        assert kept.count() == kept.where(" AND ".join(f"{n} = concat('{n}', doc_id)" for n in names)).count() > 0
    assert kept.columns[len(docs.columns):] == ["shard_", "slot_"]
