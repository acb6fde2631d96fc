"""License phrases and notices, against a plain search."""

import random

from trigram_lm.llm.licenses import NOTICES, PHRASES, THRESHOLD, TemplateIndex, find_licenses
from trigram_lm.llm.words import words_of


def test_every_place_of_a_phrase(spark):
    source = random.Random(3)
    filler = ["the", "license", "under", "version", "2", "cc", "by", "mit", "apache", "word", "nc"]
    texts = [" ".join(source.choice([*filler, *(p for _, p in PHRASES)]) for _ in range(n)) for n in (1, 5, 80, 400)] * 3
    texts += [None, "", "Under the\nMIT-License!", "CC BY-NC 4.0", "é" * 10]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    for row in find_licenses(docs).collect():
        words = words_of(texts[row.doc_id])
        places = [
            (i, label) for label, phrase in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.encode().split()
        ]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(places, default=(None,))[0], max(places, default=(None,))[0])
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_notices_with_a_missing_word(spark):
    filler = "lorem ipsum dolor sit amet " * 20
    texts = []
    for _, notice in NOTICES:
        words = notice.split()
        if (len(set(words)) - 1) / len(set(words)) >= THRESHOLD:
            gone = next(w for w in words if words.count(w) == 1)
            texts.append(filler + " ".join(w for w in words if w != gone) + " " + filler)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_licenses(docs).collect()
    assert rows and all(r.labels and r.score >= THRESHOLD for r in rows)
    assert find_licenses(docs.limit(0)).count() == 0


def test_blocks_equal_a_plain_search():
    source = random.Random(9)
    notices = [(f"n{i}", " ".join(source.choices([f"w{j}" for j in range(60)], k=k))) for i, k in enumerate((3, 9, 20, 70, 150))]
    frequency = {f"w{j}".encode(): source.randrange(50) for j in range(60)}
    index = TemplateIndex(PHRASES, notices, frequency)
    for _ in range(40):
        words = words_of(" ".join(source.choice([n for _, n in notices] + ["w1 w2", "x y", "w3"]) for _ in range(source.randrange(12))))
        found = {(start, t.label, share) for start, t, share in index.blocks(words) if not t.phrase}
        want = set()
        for template in index.templates:
            for start in range(0, len(words), template.step) if not template.phrase else ():
                shared = len(set(words[start : start + 2 * template.step]) & set(template.ordered))
                if shared >= THRESHOLD * len(template.ordered) - 1e-9:
                    want.add((start, template.label, shared / len(template.ordered)))
        assert found == want


def test_a_long_template_does_not_label_unrelated_texts(spark):
    source = random.Random(1)
    common = sorted({w for _, n in NOTICES for w in n.split()})
    docs = spark.createDataFrame([(1, " ".join(source.choices(common, k=3000)))], "doc_id long, text string")
    short = [(label, n) for label, n in NOTICES if len(n.split()) < 12]
    labels = find_licenses(docs, [], short).first().labels
    assert find_licenses(docs, [], [*short, ("long", " ".join(f"z{i}" for i in range(1500)))]).first().labels == labels
