"""Sorted text export: global order across part files and an exact round trip."""

from trigram_lm.session import new_run_folder
from trigram_lm.sources.model_text import parse_model_lines, read_model_text, write_model_text


def test_round_trip_and_global_order(spark):
    rows = [(f"w{i % 13:02d}", f"x{i % 7}", f"y{i:03d}", 1.0 / (i + 3)) for i in range(400)]
    rows.append(("a", "b", "c", 9.5e-4))
    rows.append(("a", "b", "d", 0.1620862570969165))
    model = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, probability double").repartition(6)
    path = new_run_folder(spark, "test-export")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_model_text(model, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    lines = read_model_text(spark, path)
    assert lines.select("file").distinct().count() > 1
    parsed = parse_model_lines(lines).orderBy("position").collect()
    assert [r.position for r in parsed] == list(range(len(rows)))
    expected = sorted(rows, key=lambda r: (r[0], r[1], -r[3], r[2]))
    assert [(r.w1, r.w2, r.w3, r.probability) for r in parsed] == expected


def test_parse_model_lines(spark):
    # Made-up export lines, some deliberately broken.
    lines = spark.createDataFrame(
        [("a b c\t0.5",), ("a b c\tNaN",), ("a b c\t9.5E-4",), ("a b\t0.5",), ("a b c 0.5",), ("a b c\tx",),
         ("a  b\t0.5",), ("a b c\t1.5",)],
        "line string",
    )
    got = [(r.w1, r.probability) for r in parse_model_lines(lines).collect()]
    assert got[0] == ("a", 0.5)
    assert got[1][0] == "a" and got[1][1] != got[1][1]
    assert got[2] == ("a", 9.5e-4)
    assert got[3:7] == [(None, None)] * 4
    assert got[7] == ("a", 1.5)


def test_positions_survive_files_read_in_several_splits(spark):
    rows = [("a", f"b{i % 5}", f"c{i:04d}", 1.0 / (i + 2)) for i in range(3000)]
    model = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, probability double")
    path = new_run_folder(spark, "test-export-splits")
    write_model_text(model.coalesce(1), path)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        lines = read_model_text(spark, path)
        assert spark.read.text(path).rdd.getNumPartitions() > 3
        got = [(r.position, r.line) for r in lines.orderBy("position").collect()]
    finally:
        spark.conf.set(key, before)
    assert [p for p, _ in got] == list(range(len(rows)))
    expected = sorted(rows, key=lambda r: (r[0], r[1], -r[3], r[2]))
    assert [line.split("\t")[0] for _, line in got] == [f"{a} {b} {c}" for a, b, c, _ in expected]


def test_audit_finds_predecessors_across_gaps_in_line_numbers(spark):
    from trigram_lm.operators.analysis import audit_model_export

    # Made-up export lines with gaps in the numbering and one order break per file.
    lines = spark.createDataFrame(
        [("f1", 1, "a b c\t0.5"), ("f1", 5, "a b d\t0.7"), ("f1", 9, "a a c\t0.1"),
         ("f2", 2, "b b c\t0.2"), ("f2", 3, "b b d\tNaN"), ("f2", 10, "b b e\t0.9"), ("f2", 11, "bad")],
        "file string, line_no bigint, line string",
    )
    got = {r.metric: r.value for r in audit_model_export(parse_model_lines(lines)).collect()}
    assert got == {"lines": 7, "unparsable": 1, "nan": 1, "above_one": 0, "repeated_triples": 0, "order_breaks": 2}
