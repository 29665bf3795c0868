"""The corpus pipeline on an invented corpus."""

from pyspark.sql import functions as F

import corpus_pipeline
from contactflow.llm.toxicity_grammar import score_toxicity
from tests.llm.texts import ODD_TEXTS, documents, prose


def test_stages_take_effect(spark, scratch_dir):
    langs = {i: ("en", "de")[i % 2] for i in range(120)}
    texts = [prose(langs[i], 60, i) for i in range(120)]
    for i in range(0, 120, 4):
        texts[i] = f"zorgnak {texts[i]} zorgnak"  # stands for an insult
    texts[1] += " jo.x7@mail.example.com"  # made up
    texts += [texts[3], texts[3] + " more", *ODD_TEXTS]
    docs = documents(spark, texts, langs).withColumnRenamed("source", "score")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns
    rows = {r.doc_id: r.text for r in kept.collect()}
    assert {i for i in rows if i < 122} == {i for i in range(120) if i % 4}
    assert "jo.x7@" not in rows[1] and "@mail.example.com" in rows[1] and rows[2] == texts[2]
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(rows)


def test_every_document_predicted_toxic_is_dropped(spark, scratch_dir):
    # "zorgnak" stands for an insult; two in five of the texts that have it are labelled toxic.
    texts = [prose("en", 60, i) + " zorgnak" * (i % 10 == 0) for i in range(800)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 50 in (0, 10))) for i in range(800)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    scored = score_toxicity(docs, labels).collect()
    assert any(r.predicted and r.score <= 0.5 for r in scored)
    kept = corpus_pipeline.drop_toxic(spark, docs, scratch_dir)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in scored if not r.predicted}


def test_documents_without_an_id_are_kept(spark, scratch_dir):
    docs = documents(spark, [prose("en", 40, i % 3) for i in range(6)])
    docs = docs.withColumn("doc_id", F.expr("nullif(doc_id, 4)"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == [-1, 0, 1, 2]


def test_an_empty_corpus_stays_empty(spark, scratch_dir):
    documents(spark, [""]).where("false").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
