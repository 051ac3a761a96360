"""Language identification on odd rows and on texts held out from learning."""

from pyspark.sql import functions as F

from leadscope.llm.language_id import identify_language, learn_profiles

SAMPLES = {
    "en": "the quick brown fox jumps over the lazy dog while the others think about what they have done with it",
    "de": "der schnelle braune Fuchs springt über den faulen Hund, während die anderen nicht wissen, was sie tun",
    "fr": "le rapide renard brun saute par-dessus le chien paresseux pendant que les autres ne savent pas quoi faire",
}


def test_odd_rows(spark):
    rows = [(i * 10 + j, text, lang) for i, (lang, text) in enumerate(SAMPLES.items()) for j in range(3)]
    rows += [(100, None, "en"), (101, "", "de"), (102, "1234 ... 56", "fr"), (103, "THE DOG WHILE OTHERS THINK", None),
             (None, "der Hund und die anderen", None), (104, "le chien " * 50000, None), (100, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("own"))
    found = identify_language(docs, learn_profiles(docs, F.lit(True)))
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    got = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == len(rows)
    assert [got[i]["lang_pred"] for i in (0, 10, 20)] == ["en", "de", "fr"]
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert [got[i]["lang_pred"] for i in (103, None, 104)] == ["en", "de", "fr"]
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_without_rows_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", "en")], "doc_id long, text string, lang string")
    found = identify_language(docs, learn_profiles(docs, F.lit(False)))
    assert [(r["lang_pred"], r["score"]) for r in found.collect()] == [("und", 0.0)]
    assert identify_language(docs.limit(0), learn_profiles(docs, F.lit(True))).collect() == []


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    found = identify_language(docs, learn_profiles(docs, fold != 2)).where(fold == 2)
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right >= 0.97
