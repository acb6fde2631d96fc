"""Jobs on the documents table, column by column against plain Python. The credentials are made up for the test."""

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

from trigram_lm.llm import secret_scan, sharding

TEXTS = [
    None, "", "password = hunter22 and é", 'API_KEY: "abc/def+12" token=short', "AKIA" + "Z9" * 12 + " end", "x" + "0af1" * 9,
    "Secret:'aaaaaaa' secret : bbbbbb", "passwd=12345", "😀 token = " + "ab12" * 7, "clean text of some words",
]
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KINDS = [("assign", ASSIGN, 6, 2), ("access", re.compile("AKIA[A-Z0-9]+"), 20, 0), ("hex", re.compile("[0-9a-f]+"), 24, 0)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, "en", f"s{i % 3}", 0) for i, t in enumerate(TEXTS)] + [(100 + i, f"text {i}", "en", "hot", 0) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def test_secrets(spark, folder):
    found = {r.doc_id: r for r in secret_scan.scan_documents(spark, folder).collect()}
    for doc_id, text in enumerate(TEXTS):
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, pattern, least, group) in enumerate(KINDS) for m in pattern.finditer(text or "") if len(m[group]) >= least
        ]
        row, base = found[doc_id], [s for *_, s in sorted(spans)]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(kind) for s in base) for kind, *_ in KINDS]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(row.spans.split(","))


def test_shards(spark, folder):
    slots = defaultdict(list)
    for r in sharding.shard_documents(spark, folder, shards=7).collect():
        text = (TEXTS[r.doc_id] or "") if r.doc_id < 100 else f"text {r.doc_id - 100}"
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(10)) for s in slots.values())
