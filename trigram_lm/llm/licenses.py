"""License notices in documents, found by an exact set-similarity join with templates.

A text is read as overlapping blocks of words, each a set of words like a template. Templates
of similar length share their blocks, which are two to four times as long. A block meets a template when it contains at least ``THRESHOLD`` of its distinct words.
Template words are ordered from the corpus's rarest to its commonest; any block that
meets a template must share one of the template's few rarest words (the prefix), must be
large enough, and must have enough words left from the shared one on. Only the pairs
that pass all three are compared in full, and none that qualifies is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.llm.words import readable_id, text_frequency, words_of
from trigram_lm.sources.tables import read_table

THRESHOLD = 0.85
# Words of a phrase must stand in this order, one right after another.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Notices that these licenses ask for, whole or their openings; a block may lack a word or two.
NOTICES = [
    ("apache-2", "licensed under the apache license version 2 0"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to "
        "the following conditions the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software the software is provided as is without warranty of any kind express or implied including but not limited to "
        "the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright "
        "holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or "
        "in connection with the software or the use or other dealings in the software",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that "
        "the above copyright notice and this permission notice appear in all copies",
    ),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under the creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under the creative commons attribution sharealike 4 0 international license"),
]
RESULT = (
    "doc_id string, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, matches array<struct<label: string, first_word: long, last_word: long, containment: double>>"
)


@dataclass
class Template:
    label: str
    words: list[bytes]
    ordered: list[bytes]  # distinct words, rarest first
    needed: int
    phrase: bool
    step: int = 0  # half the length of the blocks that are compared with it


class TemplateIndex:
    """Templates by the words of their prefixes. ``frequency`` counts texts by word."""

    def __init__(self, phrases: list[tuple[str, str]], notices: list[tuple[str, str]], frequency: dict[bytes, int]):
        self.templates: list[Template] = []
        for group, phrase in ((phrases, True), (notices, False)):
            for label, text in group:
                words = words_of(text)
                ordered = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
                needed = len(ordered) if phrase else math.ceil(THRESHOLD * len(ordered) - 1e-9)
                self.templates.append(Template(label, words, ordered, needed, phrase))
        # By step: the templates with each word in their prefix. Blocks overlap by half, so text
        # as long as any template of the group lies within one block.
        self.groups: dict[int, dict[bytes, list[tuple[Template, int]]]] = {}
        for template in self.templates:
            template.step = 1 << (len(template.words) - 1).bit_length()
            by_word = self.groups.setdefault(template.step, {})
            for place, word in enumerate(template.ordered[: len(template.ordered) - template.needed + 1]):
                by_word.setdefault(word, []).append((template, place))
        self.rank = {w: i for i, w in enumerate(sorted({w for t in self.templates for w in t.ordered}, key=lambda w: (frequency.get(w, 0), w)))}

    def blocks(self, words: list[bytes]) -> Iterator[tuple[int, Template, float]]:
        """(first word, template, containment) of every block that meets a template."""
        known = self.rank.keys() & set(words)
        for step, by_word in self.groups.items():
            if not by_word.keys().isdisjoint(known):
                yield from self._group_blocks(words, step, by_word)

    def _group_blocks(self, words: list[bytes], step: int, by_word: dict[bytes, list[tuple[Template, int]]]) -> Iterator[tuple[int, Template, float]]:
        starts = {b * step for i, w in enumerate(words) if w in by_word for b in (i // step - 1, i // step) if b >= 0}
        for start in sorted(starts):
            held = self.rank.keys() & set(words[start : start + 2 * step])
            ordered = sorted(held, key=self.rank.__getitem__)
            done: set[int] = set()
            for at, word in enumerate(ordered):
                for template, place in by_word.get(word, ()):
                    size = len(template.ordered)
                    if id(template) in done or len(ordered) < template.needed:
                        continue
                    done.add(id(template))  # this is the first word in common: no more than what follows it can be shared
                    if 1 + min(size - place - 1, len(ordered) - at - 1) >= template.needed:
                        shared = len(held.intersection(template.ordered))
                        if shared >= template.needed:
                            yield start, template, shared / size


def _scan(index: TemplateIndex, text: str | None) -> tuple:
    words = words_of(text)
    places: set[tuple[str, int, int]] = set()
    notices: set[tuple[str, int, int, float]] = set()
    for start, template, containment in index.blocks(words):
        end, size = min(start + 2 * template.step, len(words)), len(template.words)
        if template.phrase:
            places.update((template.label, i, i + size - 1) for i in range(start, end - size + 1) if words[i : i + size] == template.words)
        else:
            notices.add((template.label, start, end - 1, containment))
    matches = sorted([(*p, 1.0) for p in places] + list(notices), key=lambda m: (m[1], m[2], m[0]))
    return (
        len(words),
        len(places),
        min((p[1] for p in places), default=None),
        max((p[1] for p in places), default=None),
        ",".join(sorted({p[0] for p in places})),
        ",".join(sorted({m[0] for m in matches})),
        max((m[3] for m in matches), default=0.0),
        [dict(zip(("label", "first_word", "last_word", "containment"), m)) for m in matches],
    )


def find_licenses(
    docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES
) -> DataFrame:
    """License phrases and notices in every document's whole text.

    One row per row of ``docs`` (``doc_id, text``; other columns are ignored). ``n_base``
    counts the places of ``phrases``, ``first_word`` and ``last_word`` are the first and last
    word such a place starts at, ``base_labels`` their labels. ``labels`` also covers the
    notices, ``score`` is the best containment, and ``matches`` lists places and blocks.
    A null or empty text has no words, places or labels and scores 0.
    """
    vocabulary = {w for _, text in [*phrases, *notices] for w in words_of(text)}
    index = TemplateIndex(phrases, notices, text_frequency(docs, vocabulary))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches"]
        for batch in batches:
            found = pd.DataFrame([_scan(index, t) for t in batch["text"]], columns=names, index=batch.index)
            found.insert(0, "doc_id", batch["doc_id"])
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    found = docs.select(readable_id(), "text").mapInPandas(scan, RESULT)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in the ``documents`` table."""
    return find_licenses(read_table(spark, data_dir, "documents"))
