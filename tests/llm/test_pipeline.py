from corpus_pipeline import drop_copies, drop_toxic, with_own_ids


def test_rows_with_missing_or_shared_ids_are_judged_one_by_one(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    toxic = docs.exceptAll(drop_toxic(spark, docs, sf001)).first()
    # Rows made up for the test: texts without an id, a row sent twice, and one id with two texts.
    rows = [(None, toxic.text), (None, "plain one"), (None, "plain one"), (-5, "sent twice"), (-5, "sent twice"), (-6, "left"), (-6, "right")]
    odd = docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    own = with_own_ids(spark, odd)
    assert own.count() == odd.count() == own.where("doc_id is not null").select("doc_id").distinct().count()
    assert own.select("text").exceptAll(odd.select("text")).count() == 0
    kept = drop_copies(spark, drop_toxic(spark, odd, sf001), sf001).collect()
    assert toxic.text not in {r.text for r in kept}
    texts = [r.text for r in kept]
    assert [texts.count(t) for t in ("plain one", "sent twice", "left", "right")] == [1, 1, 1, 1]
    assert next(r.doc_id for r in kept if r.text == "sent twice") == -5
