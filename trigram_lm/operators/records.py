"""From raw records or running text to typed, validated n-gram records.

A corpus record is ``w1 w2 w3<TAB>year<TAB>match_count[<TAB>...]``. Field 0, with its
trailing spaces removed, splits on single spaces into tokens; field 1 is the year and
field 2 the count; later fields are ignored. A record is *valid* when it has exactly
three tokens, every token is one or more characters of the alphabet, and its count
is a whole number >= 0. Checks run in that order, and a rejected record carries the
first check it failed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigram_lm.functions.text import (
    HEBREW,
    in_alphabet,
    ngram_field,
    ngram_tokens,
    parse_count,
    parse_year,
    record_field,
    running_text_tokens,
    trigram_pattern,
)

ARITY = "arity"
ALPHABET = "alphabet"
BAD_COUNT = "bad_count"
REJECT_REASONS = (ARITY, ALPHABET, BAD_COUNT)


def parse_ngram_records(lines: DataFrame, keep: Sequence[str] = ("shard", "offset"), value: str = "value") -> DataFrame:
    """Types raw records without judging them: ``*keep, tokens, year, match_count``.

    Inner empty tokens (from doubled or leading spaces) are kept, and an empty value
    gives one empty token. ``year`` and ``match_count`` are null when the field is
    missing or not an integer; negative counts parse.
    """
    return lines.select(
        *keep,
        ngram_tokens(value).alias("tokens"),
        parse_year(record_field(value, 1)).alias("year"),
        parse_count(record_field(value, 2)).alias("match_count"),
    )


def _tokens_in_alphabet(tokens: Column, alphabet: str) -> Column:
    """True when the array has tokens and each is one or more alphabet characters.

    Alphabets never include the space, so this is one generated regex over the tokens
    joined by single spaces rather than an interpreted lambda per token.
    """
    return F.array_join(tokens, " ").rlike(f"\\A[{alphabet}]+( [{alphabet}]+)*\\z")


def filter_trigram_arity(records: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Keeps records with exactly three tokens, whatever their characters or count."""
    return records.where(F.size(tokens) == 3)


def filter_alphabet(records: DataFrame, alphabet: str = HEBREW, tokens: str = "tokens") -> DataFrame:
    """Keeps records whose every token is non-empty and made only of alphabet characters.

    Nothing is normalised: vowel points, punctuation, digits, tags and empty tokens
    reject the whole record.
    """
    return records.where(_tokens_in_alphabet(F.col(tokens), alphabet))


def rejection_reason(tokens: Column | str, match_count: Column | str, alphabet: str = HEBREW) -> Column:
    """The first failing check (``arity``, ``alphabet``, ``bad_count``), null for a valid record."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    count = F.col(match_count) if isinstance(match_count, str) else match_count
    return (
        F.when(F.size(tokens) != 3, F.lit(ARITY))
        .when(~_tokens_in_alphabet(tokens, alphabet), F.lit(ALPHABET))
        .when(count.isNull() | (count < 0), F.lit(BAD_COUNT))
    )


def classify_records(
    lines: DataFrame, alphabet: str = HEBREW, keep: Sequence[str] = ("shard", "offset", "value"), value: str = "value"
) -> DataFrame:
    """Parsed records with their ``reason`` for rejection (null when valid)."""
    parsed = lines.select(
        *keep,
        ngram_tokens(value).alias("tokens"),
        parse_year(record_field(value, 1)).alias("year"),
        parse_count(record_field(value, 2)).alias("match_count"),
    )
    return parsed.withColumn("reason", rejection_reason("tokens", "match_count", alphabet))


def valid_trigram_records(
    lines: DataFrame,
    alphabet: str = HEBREW,
    keep: Sequence[str] = ("shard", "offset"),
    value: str = "value",
    on_bad_count: str = "drop",
) -> DataFrame:
    """Valid records as ``*keep, w1, w2, w3, year, match_count``.

    One regex on field 0 settles arity and alphabet together. ``on_bad_count`` says
    what happens to a record that passes both but has a missing, non-numeric or
    negative count: ``"drop"`` skips it, ``"error"`` fails the job with a message
    naming the record and its count field.
    """
    if on_bad_count not in ("drop", "error"):
        raise ValueError("on_bad_count must be 'drop' or 'error'")
    field0 = ngram_field(value)
    raw_count = record_field(value, 2)
    count = parse_count(raw_count)
    words = F.split(field0, " ", -1)
    shaped = lines.where(field0.rlike(trigram_pattern(alphabet)))
    if on_bad_count == "drop":
        checked_count = count
        shaped = shaped.where(count >= 0)
    else:
        where = F.concat_ws(":", *[F.col(c).cast("string") for c in keep]) if keep else F.lit("?")
        message = F.concat(
            F.lit("bad count in record "),
            where,
            F.lit(": '"),
            F.coalesce(raw_count, F.lit("<missing>")),
            F.lit("'"),
        )
        checked_count = F.when(count.isNull() | (count < 0), F.raise_error(message)).otherwise(count)
    return shaped.select(
        *keep,
        F.get(words, 0).alias("w1"),
        F.get(words, 1).alias("w2"),
        F.get(words, 2).alias("w3"),
        parse_year(record_field(value, 1)).alias("year"),
        checked_count.cast("bigint").alias("match_count"),
    )


def text_windows(
    docs: DataFrame, id_col: str, text_col: str, carry: Sequence[str] = (), alphabet: str | None = None
) -> DataFrame:
    """Every run of three consecutive tokens of each text, windows never crossing texts.

    Columns: ``id_col, *carry, position, w1, w2, w3`` where ``position`` is the 0-based
    index of the window's first token. Texts with fewer than three tokens, or null
    text, give no rows. With ``alphabet``, only windows whose three tokens are all
    alphabet words are kept. (Testing the three words of each window with generated
    code is faster than testing each token once with an interpreted array lambda.)
    """
    tokens = running_text_tokens(text_col)
    with_tokens = docs.select(id_col, *carry, tokens.alias("_tokens"))
    n = F.greatest(F.size("_tokens") - F.lit(2), F.lit(0))
    parts = [
        F.slice("_tokens", F.lit(1), n).alias("w1"),
        F.slice("_tokens", F.lit(2), n).alias("w2"),
        F.slice("_tokens", F.lit(3), n).alias("w3"),
    ]
    exploded = with_tokens.select(id_col, *carry, F.posexplode(F.arrays_zip(*parts)).alias("position", "_w"))
    windows = exploded.select(
        id_col,
        *carry,
        F.col("position").cast("bigint").alias("position"),
        F.col("_w.w1").alias("w1"),
        F.col("_w.w2").alias("w2"),
        F.col("_w.w3").alias("w3"),
    )
    if alphabet is None:
        return windows
    return windows.where(in_alphabet("w1", alphabet) & in_alphabet("w2", alphabet) & in_alphabet("w3", alphabet))


def text_to_trigram_records(passages: DataFrame) -> DataFrame:
    """Records from running text: one per window, with the passage's year and count 1.

    Columns: ``passage_id, position, w1, w2, w3, year, match_count``. No alphabet filter.
    """
    windows = text_windows(passages, "passage_id", "body", carry=("year",))
    return windows.select(
        "passage_id",
        "position",
        "w1",
        "w2",
        "w3",
        F.col("year").cast("int").alias("year"),
        F.lit(1).cast("bigint").alias("match_count"),
    )
