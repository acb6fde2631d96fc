"""Column expressions that tokenise, parse and validate corpus text.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word alphabets, written as the inside of a Java regex character class (never
# including the space, which separates words).
HEBREW = "א-ת"  # Hebrew letters alef (U+05D0) to tav (U+05EA), final forms included
LATIN = "A-Za-z"  # ASCII letters only
UNICODE_LETTERS = "\\p{L}"  # any Unicode letter, general category L

# A running-text token: a maximal run of characters other than space, tab, CR and LF.
RUNNING_TEXT_TOKEN = "[^ \\t\\r\\n]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_fields(value: Column | str) -> Column:
    """All tab-separated fields of a corpus record, empty fields kept."""
    return F.split(_col(value), "\t", -1)


def record_field(value: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a tab-separated record, null when absent."""
    return F.get(record_fields(value), index)


def ngram_field(value: Column | str) -> Column:
    """Field 0 of a record with its trailing spaces removed."""
    return F.rtrim(record_field(value, 0))


def ngram_tokens(value: Column | str) -> Column:
    """Tokens of field 0, split on single spaces; inner empty tokens are kept."""
    return F.split(ngram_field(value), " ", -1)


def parse_count(raw: Column | str) -> Column:
    """A count field as a 64-bit integer, surrounding whitespace ignored.

    Missing, non-numeric and out-of-range values give null; negative numbers parse.
    """
    return _col(raw).try_cast("bigint")


def parse_year(raw: Column | str) -> Column:
    """A year field as an integer after trimming whitespace, else null."""
    return _col(raw).try_cast("int")


def word_pattern(alphabet: str) -> str:
    """Regex that matches one whole word of the alphabet."""
    return f"\\A[{alphabet}]+\\z"


def trigram_pattern(alphabet: str) -> str:
    """Regex that matches three words of the alphabet separated by single spaces."""
    return f"\\A[{alphabet}]+ [{alphabet}]+ [{alphabet}]+\\z"


def in_alphabet(word: Column | str, alphabet: str) -> Column:
    """True when ``word`` is non-empty and every character is in the alphabet."""
    return _col(word).rlike(word_pattern(alphabet))


def running_text_tokens(text: Column | str) -> Column:
    """Tokens of running text: maximal runs of non-whitespace (space, tab, CR, LF)."""
    return F.regexp_extract_all(_col(text), F.lit(RUNNING_TEXT_TOKEN), 0)


def strip_carriage_return(line: Column | str) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.regexp_replace(_col(line), "\\r\\z", "")


def context_words(context: Column | str) -> Column:
    """Words of a free-form context: trimmed of surrounding whitespace, split on whitespace runs."""
    trimmed = F.regexp_replace(_col(context), "\\A\\s+|\\s+\\z", "")
    return F.split(trimmed, "\\s+", -1)
