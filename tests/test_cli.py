"""The command line lists the jobs and runs one into Parquet."""

from trigram_lm.__main__ import main
from trigram_lm.session import new_run_folder


def test_list_names_every_batch_job(capsys):
    assert main(["list"]) == 0
    names = set(capsys.readouterr().out.split())
    assert {"build_model_from_sequence_records", "top_continuations", "bigram_prefix_counts", "audit_prior_model_export"} <= names


def test_run_writes_the_result(spark, sf0001):
    out = new_run_folder(spark, "test-cli")
    assert main(["run", "corpus_total", sf0001, out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].c0 > 0


def test_models_from_sequence_and_text_files_equal_the_tables_model(spark):
    values = ["א ב ג\t1900\t3", "א ב ד\t1900\t1", "ב ג א\t1900\t2", "x y z\t1900\t9"]
    folder = new_run_folder(spark, "test-files")
    spark.sparkContext.parallelize(list(enumerate(values)), 2).saveAsSequenceFile(f"{folder}/seq")
    spark.createDataFrame([(v + "\r",) for v in values], "value string").write.text(f"{folder}/crlf")
    lines = spark.createDataFrame([("s", i, v) for i, v in enumerate(values)], "shard string, offset bigint, value string")
    lines.write.parquet(f"{folder}/table")
    exports = []
    for kind, source in (("sequence", "seq"), ("text", "crlf"), ("parquet", "table")):
        assert main(["model", kind, f"{folder}/{source}", f"{folder}/{kind}"]) == 0
        exports.append(sorted(r.value for r in spark.read.text(f"{folder}/{kind}/model_text").collect()))
    assert exports[0] == exports[1] == exports[2] and len(exports[0]) == 3
