"""Packing places every piece once, without gaps, in close to the fewest sequences."""

import numpy as np
import pytest

from trigram_lm.llm import packing
from trigram_lm.llm.text_ids import tokenizer_file


def used(plan, histogram, capacity):
    """The tokens in every sequence of a plan, after checking that its pieces lie end to end."""
    held = {s: [] for s in range(plan.sequences)}
    runs = sorted(plan.runs)
    for k, (length, rank, sequence, each, offset) in enumerate(runs):
        last = runs[k + 1][1] if k + 1 < len(runs) and runs[k + 1][0] == length else histogram[length]
        for i in range(last - rank):
            held[sequence + i // each].append((offset + i % each * length, length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert 0 < end <= capacity
    assert sum(map(len, held.values())) == sum(histogram.values())
    return held


@pytest.mark.parametrize("seed", range(12))
def test_plans_are_sound_and_tight(seed):
    random = np.random.default_rng(seed)
    lengths = np.clip(random.lognormal(5 + seed % 4, 1, 3000).astype(int), 1, 2048)
    histogram = {int(x): int(n) for x, n in zip(*np.unique(lengths, return_counts=True))}
    plan = packing.plan_packing(histogram, 2048)
    used(plan, histogram, 2048)
    least = -(-sum(x * n for x, n in histogram.items()) // 2048)
    assert plan.sequences <= 1.01 * max(least, int((lengths > 1024).sum())) + 1


def test_large_lengths_combine_exactly():
    histogram = {1200: 500, 848: 500, 700: 300, 648: 300}
    plan = packing.plan_packing(histogram, 2048)
    used(plan, histogram, 2048)
    assert plan.sequences == 700  # 1200 + 848, and 700 + 700 + 648 or 700 + 648 + 648


def test_plan_size_does_not_follow_the_number_of_pieces():
    histogram = {length: 1_000_000_007 for length in range(1, 2049)}
    assert len(packing.plan_packing(histogram, 2048).runs) < 50_000


def test_odd_rows(spark):
    rows = [(1, "one two three"), (1, "one two three"), (2, None), (3, ""), (None, "no id"), (4, "word " * 5000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int")
    placed = packing.pack(docs, tokenizer_file("word_bpe_49k.json")).collect()
    assert sum(r.length for r in placed) == 4 + 4 + 1 + 1 + 3 + 5001
    assert sorted(r.piece for r in placed if r.doc_id == 4) == [0, 1, 2]
    ends = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert packing.pack(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0
