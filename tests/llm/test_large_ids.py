"""Ids that a floating-point number can't hold, in a table where one id is missing."""

from trigram_lm.llm.decontamination import find_leaks
from trigram_lm.llm.licenses import find_licenses
from trigram_lm.llm.near_duplicates import near_duplicates
from trigram_lm.llm.packing import pack
from trigram_lm.llm.text_ids import tokenizer_file

IDS = [2**60 + 1, 2**60 + 3, 2**60 + 5, None]
ITEM = "the largest animal that ever lived on land or in the sea is the blue whale"


def documents(spark, texts):
    return spark.createDataFrame(list(zip(IDS, texts)), "doc_id long, text string").coalesce(1)


def test_near_duplicates(spark):
    text = "a text of more than five words"
    found = near_duplicates(documents(spark, [text, text, "something else entirely", text])).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in found if r.doc_id} == {(IDS[0], IDS[0], True), (IDS[1], IDS[0], False), (IDS[2], IDS[2], True)}


def test_licenses(spark):
    found = find_licenses(documents(spark, ["under the MIT license", "", None, "cc by nc"])).collect()
    assert {(r.doc_id, r.base_labels) for r in found} == {(IDS[0], "mit"), (IDS[1], ""), (IDS[2], ""), (None, "cc-by-nc")}


def test_leaks(spark):
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    found = find_leaks(documents(spark, ["clean", f"so {ITEM}", ITEM, ITEM]), benchmark).collect()
    assert {r.doc_id for r in found} == {IDS[1], IDS[2], None}


def test_packing(spark):
    found = pack(documents(spark, ["one", "two", "three", "four"]), tokenizer_file("word_bpe_49k.json")).collect()
    assert {r.doc_id for r in found} == set(IDS)
