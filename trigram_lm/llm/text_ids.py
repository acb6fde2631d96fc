"""Token ids of texts from a tokenizer file, with each distinct word encoded once per worker.

A byte-pair tokenizer never merges across the start of a white-space run, so a text's
ids are the ids of its words one after another. Words repeat far more than texts do;
remembering their ids takes most of the work out of encoding a corpus.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode white space, as the tokenizers' split patterns understand it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
# A word of plain letters ends where a full stop, a comma or white space follows, and a single
# line break before one stands alone; anything else stays together up to the next white space.
_SPLIT = {
    True: re.compile(f" ?[{_LETTER}]+(?=[{_SPACE}.,]|\\Z)|\n(?=[{_LETTER}])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"),
    False: re.compile(f"[{_LETTER}]+(?=[{_SPACE}.,]|\\Z)|[^{_SPACE}]+"),
}
# A word that is one unit to the tokenizers: letters after one space at most.
_PLAIN = re.compile(f" ?[{_LETTER}]+").fullmatch
# Byte-level vocabularies write the bytes that aren't printable Latin-1 as the characters from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SHOWN = {byte: 0x100 + i for i, byte in enumerate(_HIDDEN)}
_SHOWN_SPACE = chr(_SHOWN[0x20])
# Words remembered per worker, about 60 MB. Beyond that, those seen once are forgotten.
MAX_WORDS = 350_000
MAX_IDS = 20_000_000
# Characters handled at a time, which bounds a worker's memory whatever the batch size.
SLICE_CHARS = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts with a ``tokenizers`` definition, remembering the ids of each word.

    ``keeps_space`` says whether white space reaches the ids (byte-level vocabularies)
    or is dropped. A special token's string in a text becomes that token, as the tokenizers
    library has it. ``max_words`` are remembered at most (default: ``MAX_WORDS``).
    """

    def __init__(self, definition: str, keeps_space: bool, max_words: int | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_space = keeps_space
        self.max_words = max_words or MAX_WORDS
        self.words = _SPLIT[keeps_space].findall
        self.code = _Codes()
        self.pool = np.zeros(0, np.uint32)
        self.starts, self.sizes, self.uses = (np.zeros(0, np.int64) for _ in range(3))

    def _ids(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words ``codes`` stand for, and where each word's end."""
        sizes = self.sizes[codes]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.pool[np.arange(total) + np.repeat(self.starts[codes] - (ends - sizes), sizes)], ends

    def _forget_rare(self) -> None:
        kept = np.flatnonzero(self.uses > 1)
        kept = np.sort(kept[np.argsort(-self.uses[kept], kind="stable")[: self.max_words // 2]])
        if self.sizes[kept].sum() > MAX_IDS // 2:  # words of extreme length
            kept = kept[:0]
        self.pool, ends = self._ids(kept)
        self.sizes, self.uses = self.sizes[kept], self.uses[kept]
        self.starts = ends - self.sizes
        words = list(self.code)
        self.code = _Codes((words[i], code) for code, i in enumerate(kept.tolist()))

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word; the merging alone will do for plain ones."""
        found: list = [None] * len(words)
        rest = []
        tokenize = self.tokenizer.model.tokenize
        for i, word in enumerate(words):
            if _PLAIN(word):
                shown = word if self.keeps_space else word.lower()
                shown = shown.replace(" ", _SHOWN_SPACE) if shown.isascii() else shown.encode().decode("latin-1").translate(_SHOWN)
                found[i] = [token.id for token in tokenize(shown)]
            else:
                rest.append(i)
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            found[i] = e.ids
        return found

    def _learn(self) -> None:
        found = self._encode_words(self.code.new)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.uses = np.concatenate([self.uses, np.zeros_like(sizes)])
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        self.code.new = []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each text."""
        # The many short-lived lists would set off collections that search the whole memory.
        collecting = gc.isenabled()
        gc.disable()
        try:
            whole = [i for i, text in enumerate(texts) if any(token in text for token in self.special)]
            return self._encode_with_special(texts, whole) if whole else self._encode(texts)
        finally:
            if collecting:
                gc.enable()

    def _encode_with_special(self, texts: list[str], whole: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`; the texts numbered ``whole`` hold special tokens and aren't cut into words."""
        rest = list(texts)
        for i in whole:
            rest[i] = ""
        ids, counts = self._encode(rest)
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for i, found in zip(whole, self.tokenizer.encode_batch_fast([texts[i] for i in whole], add_special_tokens=False)):
            parts[i] = np.array(found.ids, np.uint32)
        return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.code) > self.max_words or len(self.pool) > MAX_IDS:
            self._forget_rare()
        words = [self.words(t) for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.fromiter(map(self.code.__getitem__, chain.from_iterable(words)), np.int64, int(counts.sum()))
        if self.code.new:
            self._learn()
        self.uses += np.bincount(codes, minlength=len(self.uses))
        ids, ends = self._ids(codes)
        return ids, np.diff(np.concatenate([[0], ends])[np.cumsum(counts)], prepend=0)


class _Codes(dict):
    """Numbers words as they are first asked for and lists the new ones."""

    def __init__(self, known: Iterable[tuple[str, int]] = ()):
        super().__init__(known)
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        self.new.append(word)
        return code


@lru_cache(maxsize=2)
def word_encoder(definition: str, keeps_space: bool, max_words: int | None = None) -> WordEncoder:
    """One encoder per worker process, kept for its later tasks."""
    return WordEncoder(definition, keeps_space, max_words)


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``chars`` characters in all, one text at least."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= chars:
            yield first, i + 1
            first, held = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, list[str]]]:
    """Consecutive ranges of about ``SLICE_CHARS`` bytes of a text column, with their texts.

    Only one range at a time becomes Python strings.
    """
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // SLICE_CHARS
    bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b > a:
            yield a, b, texts.slice(a, b - a).to_pylist()
