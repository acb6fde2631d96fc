"""Words of texts, in how many texts of a corpus given words occur, and ids that survive pandas."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digits, letters and bytes beyond ASCII make words; A-Z count as a-z.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def readable_id(name: str = "doc_id") -> Column:
    """A whole-number id as text: pandas turns a batch of numbers with a null into rounded ones."""
    return F.col(name).cast("long").cast("string").alias(name)


def words_of(text: str | None) -> list[bytes]:
    """The lower-case words of a text, as UTF-8; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def text_frequency(texts: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many of all ``texts`` (column ``text``) each word of ``vocabulary`` occurs.

    The vocabulary goes to every task, so it must be that of a bounded text, not a corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(vocabulary.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    counts = texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}
