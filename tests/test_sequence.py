"""SequenceFile and plain-text corpus input."""

from trigram_lm.session import new_run_folder
from trigram_lm.sources.sequence import read_ngram_sequencefile
from trigram_lm.sources.text import read_ngram_text, read_text_corpus


def test_sequencefile_round_trip_drops_the_key(spark):
    folder = new_run_folder(spark, "test-seq")
    values = ["א ב ג\t1900\t1", "x y z\t1901\t2", ""]
    spark.sparkContext.parallelize(list(enumerate(values)), 2).saveAsSequenceFile(folder)
    got = read_ngram_sequencefile(spark, folder)
    assert got.columns == ["value"]
    assert sorted(r.value for r in got.collect()) == sorted(values)


def test_crlf_and_lf_text_files_read_alike(spark):
    folder = new_run_folder(spark, "test-text")
    import os

    os.makedirs(folder)
    with open(f"{folder}/crlf.txt", "wb") as f:
        f.write(b"a b c\t1900\t1\r\nd e f\t1900\t2\r\n")
    with open(f"{folder}/lf.txt", "wb") as f:
        f.write(b"a b c\t1900\t1\nd e f\t1900\t2")
    assert sorted(r.value for r in read_ngram_text(spark, folder).collect()) == [
        "a b c\t1900\t1", "a b c\t1900\t1", "d e f\t1900\t2", "d e f\t1900\t2",
    ]


def test_text_corpus_lines_lose_one_carriage_return(spark):
    lines = spark.createDataFrame(
        [("f", 1, "a b c\t1\t1\r"), ("f", 2, "a b c\t1\t1\r\r"), ("f", 3, " a b \t1\t1")],
        "file string, line_no bigint, line string",
    )
    got = [r.value for r in read_text_corpus(lines).orderBy("line_no").collect()]
    assert got == ["a b c\t1\t1", "a b c\t1\t1\r", " a b \t1\t1"]
