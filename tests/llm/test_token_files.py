"""Token files hold the ids of whole texts and can be read in part."""

import glob
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from trigram_lm.llm import text_ids, token_files
from trigram_lm.llm.text_ids import WordEncoder, tokenizer_file

ODD_TEXTS = [
    "", " ", "plain words, and more.", "it's  a \n b", "x" * 300 + " é́ ß.Ünd,", "don't<|endoftext|> stop 12 34.5\t\r\n",
    "İstanbul ΑΣ. Σ", "a b  \n c 　", "foo.bar,,baz  .", "naïve, 你好 мир", "\x1c \x85 z", "a\x00b",
    "<|endoftext|>", "one.\nTwo\n\nThree \nFour\n Five\n", "\nstart", "\r\nreturn", "a\n.b",
]


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_words_one_by_one_equal_whole_texts(name, keeps_space):
    whole = Tokenizer.from_str(tokenizer_file(name))
    encoder = WordEncoder(tokenizer_file(name), keeps_space)
    for _ in range(2):  # the second time from memory
        ids, sizes = encoder.encode(ODD_TEXTS)
        want = [e.ids for e in whole.encode_batch(ODD_TEXTS, add_special_tokens=False)]
        assert sizes.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]


def test_a_full_memory_forgets_only_rare_words(monkeypatch):
    monkeypatch.setattr(text_ids, "MAX_WORDS", 20)
    whole = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    encoder = WordEncoder(tokenizer_file("byte_bpe_50k.json"), True)
    for i in range(30):
        texts = [f"the common words and rare{i}x number{i}", "the common words"]
        ids, _ = encoder.encode(texts)
        assert ids.tolist() == [x for t in texts for x in whole.encode(t).ids]
    assert " common" in encoder.code and " rare1x" not in encoder.code and len(encoder.code) < 40


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "files")
    rows = [(7, "seven words"), (None, "no id"), (3, None), (5, "same id"), (5, "another text"), (9, "x " * 5000)]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, ids string")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return path


def test_digest_follows_document_order(spark, written):
    tokenizer = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    ordered = [(None, "no id"), (3, ""), (5, "another text"), (5, "same id"), (7, "seven words"), (9, "x " * 5000)]
    want, start = [], 0
    for doc_id, text in ordered:
        ids = np.array([*tokenizer.encode(text).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    got = token_files.token_file_digest(spark, written).orderBy("start").collect()
    assert [tuple(r) for r in got] == want


def test_selective_reads(spark, written):
    rows = token_files.read_token_ids(spark, written, first=6, last=8).collect()
    assert [r.doc_id for r in rows] == [7] and rows[0].ids[-1] == 2
    metadata = token_files.read_token_metadata(spark, written)
    assert metadata.count() == 6 and "ids" not in metadata._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1]


def test_layout(written):
    part = next(f for f in sorted(glob.glob(os.path.join(written, "*.parquet"))) if pq.ParquetFile(f).metadata.num_rows)
    columns = {}
    group = pq.ParquetFile(part).metadata.row_group(0)
    for i in range(group.num_columns):
        columns[group.column(i).path_in_schema.split(".")[0]] = group.column(i)
    assert "DELTA_BINARY_PACKED" in columns["part_start"].encodings
    assert any("DICTIONARY" in e for e in columns["ids"].encodings)
    assert columns["doc_id"].has_offset_index and columns["doc_id"].has_column_index


def test_empty_table(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/t", tokenizer_file("byte_bpe_50k.json"), 2)
    assert token_files.token_file_digest(spark, f"{tmp_path}/t").count() == 0
