"""Language identification on held-out documents and odd rows."""

from pyspark.sql import functions as F

from storeroom.llm.language import document_languages, learn_languages, predict_languages


def test_held_out_documents(spark, sf_dir):
    found = document_languages(spark, sf_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert found.count() == docs.count()
    assert right > 0.97


def test_odd_rows(spark):
    labelled = [("the cat sat on the mat", "en"), ("le chat est sur la table", "fr"), (None, "de"), ("ohne", None)]
    model = learn_languages(spark.createDataFrame(labelled * 2, "text string, lang string"))
    assert model.languages == ["en", "fr"]
    texts = [None, "", "123 !?_", "the the", "La TABLE", "catsat", "x" * 100_000, "chat " * 400_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    found = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(docs.drop("score"), model).collect()}
    assert [found[i][0] for i in range(6)] == ["und", "und", "und", "en", "fr", "en"]
    assert found[7][0] == "fr" and all(0 <= s <= 1 for _, s in found.values())
    none = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in predict_languages(docs.drop("score"), none).collect()} == {"und"}
    assert predict_languages(docs.limit(0), model).count() == 0


def test_numbers_are_not_letters(spark):
    rows = [("the cat sat on the mat", "en"), ("die katze sitzt da", "de")]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([("½ ² 12 _ !",), ("½ the",)], "text string")
    assert [r.lang_pred for r in predict_languages(docs, model).collect()] == ["und", "en"]
