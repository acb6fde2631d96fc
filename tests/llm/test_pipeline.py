"""The corpus pipeline on a table of a test folder and on an empty one. The credential is made up for the test."""

import corpus_pipeline


def write(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    item = "the largest animal that ever lived on land or in the sea is the blue whale"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return item


def test_stages(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(50))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    item = "the largest animal that ever lived on land or in the sea is the blue whale"
    rows = [(1, long), (2, long + " end"), (3, f"we know {item} of course"), (4, "token = " + "0af1" * 10), (5, None), (6, "fine")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], schema)
    write(spark, tmp_path / "some", docs)
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, f"{tmp_path}/some")
        assert rows.columns == docs.columns
    assert {r.doc_id: r.text for r in rows.collect()} == {1: long, 4: "[secret]", 5: None, 6: "fine"}
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect()) == [1, 4, 5, 6]
    write(spark, tmp_path / "none", docs.limit(0))
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
