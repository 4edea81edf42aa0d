"""Stages of the corpus pipeline on small made-up rows."""

import corpus_pipeline


def test_keeps_one_of_texts_that_share_80_hundredths(spark):
    # Two of 100 words differ: 86 of 106 five-word shingles are shared, but only 89 of
    # 105 four-word ones.
    words = [f"w{k}" for k in range(100)]
    edited = ["x" if k in (30, 60) else w for k, w in enumerate(words)]
    other = ["y" if k in (20, 40, 60) else w for k, w in enumerate(words)]
    df = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(other))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, df, "").collect()} == {1, 3}


def test_drops_languages_that_no_document_is_labelled_with(spark, sf001):
    labelled = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    others = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
              "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
              "Все люди рождаются свободными и равными в своем достоинстве и правах.",
              "人人生而自由，在尊严和权利上一律平等。"]
    unlabelled = spark.createDataFrame([(-1 - k, t, None) for k, t in enumerate(others)], labelled.schema)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_language(spark, labelled.union(unlabelled), "").collect()}
    assert not kept & {-1, -2, -3, -4}
    assert len(kept) >= 0.99 * labelled.filter("text rlike '[a-z]'").select("doc_id").distinct().count()


def test_keeps_all_documents_without_labelled_languages(spark):
    df = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_language(spark, df, "").count() == 2


def test_all_stages(spark, odd, scratch):
    """Made-up documents with one fault each, among the rows of a table."""
    schema = spark.read.parquet(f"{odd}/documents.parquet").schema
    good = spark.read.parquet(f"{odd}/documents.parquet").filter("lang = 'en' and length(text) > 200").first().text
    item = spark.read.parquet(f"{odd}/benchmark.parquet").filter("length(text) > 100").first().text
    own = " ".join(f"and then the {k} of the others was there" for k in "house garden river mountain street window table village".split())
    passage = "The first of them was here. The second of them was there. The third one was on the way to it."
    texts = {-10: f"At the beginning it was like this. {passage}", -9: f"{own}.", -8: f"Before that it was only the best of all. {passage}\nAfter that it is in the end of the day.",
             -7: f"{own} now.", -6: f"What is that for. {item} So it is.", -5: None, -4: "123 456", -3: good + " " + own}
    rows = [tuple({"doc_id": k, "text": t, "lang": None}.get(c) for c in schema.names) for k, t in texts.items()]
    docs = spark.read.parquet(f"{odd}/documents.parquet").union(spark.createDataFrame(rows, schema))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{odd}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")

    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        seen.append({r.doc_id: r.asDict().get("text") for r in docs.filter("doc_id < 0").collect()})
    assert seen[0].keys() == {-10, -9, -8, -7, -6, -3}
    assert seen[1][-8] == "Before that it was only the best of all.\nAfter that it is in the end of the day."
    assert seen[2].keys() == {-10, -9, -8, -6, -3}
    assert seen[3].keys() == seen[4].keys() == {-10, -9, -8, -3}
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()
