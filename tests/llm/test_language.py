import random

from pyspark.sql import functions as F

from seastate.llm.language import fit_languages, identify_languages, keep_known_languages, languages_with_holdout
from seastate.sources.tables import Tables

from .helpers import ODD_TEXTS, SCHEMA, documents


def test_held_out_accuracy(spark, medium):
    docs = Tables(spark, medium).documents
    found = languages_with_holdout(docs).join(docs.select("doc_id", "lang", "text"), "doc_id")
    judged = found.filter("held_out AND lang IS NOT NULL AND lang_pred <> 'und' AND length(text) > 40")
    right, total = judged.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 150 and right / total > 0.95
    assert found.filter("score < 0 OR score > 1 OR score IS NULL").isEmpty()


def test_mixed_text_gets_both_languages(spark, medium):
    docs = Tables(spark, medium).documents
    long = {r.lang: r.text for r in docs.filter("length(text) > 2000 AND lang IN ('en', 'fr')").orderBy("doc_id").collect()}
    model = fit_languages(docs)
    mixed = long["en"][:2000] + " " + long["fr"][:1000]
    row = identify_languages(documents(spark, [mixed, long["fr"][:1000]]), model).orderBy("doc_id").collect()
    assert row[0].lang_pred == "en" and 0.5 < row[0].score < 0.85
    assert row[1].lang_pred == "fr" and row[1].score > 0.9


def test_rare_languages_are_learned_from_all_their_texts(spark):
    """Made-up words stand for two languages, one of them rare."""
    common = documents(spark, ["lorem ipsum dolor"] * 3000, lang="aa")
    rare = documents(spark, ["zyx wvu tsr"] * 3, lang="bb").withColumn("doc_id", F.col("doc_id") + 3000)
    model, alone = fit_languages(common.unionByName(rare), sample=20), fit_languages(rare)
    assert model.languages == ["aa", "bb"]
    assert (model.log_p[1] == alone.log_p[0]).all()


def test_odd_texts(spark, medium):
    model = fit_languages(Tables(spark, medium).documents)
    texts = ODD_TEXTS + ["123 !?", "é", "a"]
    got = {r.doc_id: r.lang_pred for r in identify_languages(documents(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        assert (got[i] == "und") == (text is None or not any(c.isalpha() for c in text))


def test_filter_keeps_columns_and_clean_documents(spark, medium):
    docs = Tables(spark, medium).documents.withColumn("score", F.lit(1))
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns
    assert kept.count() > 0.9 * docs.filter("text RLIKE '[a-z]'").count()


def test_filter_keeps_clean_texts_in_several_languages_and_drops_noise(spark, medium):
    docs = Tables(spark, medium).documents
    long = {r.lang: r.text for r in docs.filter("length(text) > 2000 AND text NOT LIKE '%$%'").orderBy("doc_id").collect()}
    parts = [long[lang][:1000] for lang in ("en", "fr", "de", "es")]
    rng = random.Random(1)
    noise = "".join(rng.choices("qxzjkwvyQXZJ", k=3000))
    texts = [" ".join(parts[:3]), " ".join(parts), " ".join(p[:200] for p in parts), noise, "12345 678", None]
    added = documents(spark, texts, lang=None).withColumn("doc_id", F.col("doc_id") + 10**9)
    kept = keep_known_languages(docs.unionByName(added)).filter(F.col("doc_id") >= 10**9)
    assert {r.doc_id - 10**9 for r in kept.collect()} == {0, 1, 2}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert languages_with_holdout(empty).count() == 0
    assert {r.lang_pred for r in identify_languages(documents(spark, ["text"]), fit_languages(empty)).collect()} == {"und"}
