"""Attach the context, pair, word and total counts each triple is scored with.

Three ways to fill the counts, chosen by ``mode``:

``prefix`` (default)
    ``n2 = c(w2, w3, *)``, ``c1 = c(w2, *, *)`` and ``n1 = c(w3, *, *)``: counts of the
    triples that *start* with the looked-up words. A key that starts no triple gives 0.
``carry``
    The same counts, but a key that starts no triple takes the count of the greatest
    existing key below it in code-point order (0 if there is none), as a sorted
    single-pass lookup that keeps its last value does; use it to reconcile with
    outputs made that way. Scores can then exceed 1.
``positional``
    ``n2 = c(*, w2, w3)``, ``c1 = c(*, w2, *)`` and ``n1 = c(*, *, w3)``: counts by
    middle and last position. No lookup can miss.

``c2 = c(w1, w2, *)`` and ``c0 = c(*, *, *)`` are the same in every mode.

Every lookup is a many-to-one equi-join that keeps every triple. No side is hinted
for broadcast: adaptive execution measures each side after its shuffle and
broadcasts it only when it is small, and otherwise splits the partition of a hot word.
It can split only if both sides come straight from a shuffle, so the pair and word
counts are saved before they are looked up: an aggregate in the join's own stage would
keep all of a common word's triples in one task.
Between lookups a triple's words travel as one string, its ``ngram``, and the words looked up
are cut out of it on the way. That shuffles about a third less than a column per word.
The only broadcasts are tables whose size is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from trigram_lm.operators.counts import bigram_prefix_counts, corpus_total
from trigram_lm.session import shuffle_partitions
from trigram_lm.sources.stages import materialize

MODES = ("prefix", "carry", "positional")
WORDS = ("w1", "w2", "w3")
FEATURE_COLUMNS = ("n3", "c2", "n2", "c1", "n1", "c0")


def saved_prefix_counts(trigrams: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The pair table ``*by, a, b, n`` and the word table ``*by, a, n``, saved for lookups.

    Words are summed from the pairs, so the triples are read once.
    """
    bigrams = materialize(bigram_prefix_counts(trigrams, by), "pair-counts")
    unigrams = bigrams.groupBy(*by, "a").agg(F.sum("n").cast("bigint").alias("n"))
    return bigrams, materialize(unigrams, "word-counts")


def _pack(df: DataFrame) -> DataFrame:
    """``df`` with ``ngram`` in place of ``w1, w2, w3``. Words never hold a space."""
    return df.select(F.concat_ws(" ", *WORDS).alias("ngram"), *[c for c in df.columns if c not in WORDS])


def _word(df: DataFrame, name: str) -> Column:
    """The word ``name`` of a triple, packed or not."""
    if "ngram" not in df.columns:
        return F.col(name)
    upto = F.substring_index("ngram", " ", WORDS.index(name) + 1)
    return upto if name == "w1" else F.substring_index("ngram" if name == "w3" else upto, " ", -1)


def _lookup(
    df: DataFrame,
    table: DataFrame,
    keys: dict[str, str],
    value: str,
    name: str,
    by: Sequence[str],
    how: str = "left",
    hit: str | None = None,
) -> DataFrame:
    """Joins ``table[value]`` onto ``df`` as ``name``; ``keys`` maps df columns or a packed triple's words to table columns.

    ``hit`` names a column that tells whether the key was in the table, as its ``found`` says if it has one.
    """
    right_cols = [F.col(t).alias(f"{d}_key") for d, t in ({b: b for b in by} | keys).items()]
    right_cols.append(F.col(value).alias(name))
    if hit:
        right_cols.append((F.col("found") if "found" in table.columns else F.lit(True)).alias(hit))
    match = [F.col(b) == F.col(f"{b}_key") for b in by] + [_word(df, d) == F.col(f"{d}_key") if d in WORDS else F.col(d) == F.col(f"{d}_key") for d in keys]
    joined = df.join(table.select(*right_cols), match, how)
    out = [F.col(c) for c in df.columns] + [F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)]
    if hit:
        out.append(F.coalesce(F.col(hit), F.lit(False)).alias(hit))
    return joined.select(*out)


def attach_context_count(df: DataFrame, bigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``c2``, the count of the triple's leading pair ``(w1, w2)``; always found.

    Here as in the other lookups, pass saved counts (:func:`saved_prefix_counts`). The result has a
    column per word and stays partitioned by context.
    """
    others = [c for c in df.columns if c not in ("ngram", *WORDS)]
    rest = F.substring_index("ngram", " ", -2) if "ngram" in df.columns else F.concat_ws(" ", "w2", "w3")
    halves = df.select(_word(df, "w1").alias("w1"), rest.alias("_rest"), *others)
    pairs = bigrams.select(*[F.col(b).alias(f"{b}_key") for b in by], F.col("a").alias("w1_key"), F.col("b").alias("w2"), F.col("n").cast("bigint").alias("c2"))
    match = [F.col(b) == F.col(f"{b}_key") for b in by] + [F.col("w1") == F.col("w1_key"), F.substring_index("_rest", " ", 1) == F.col("w2")]
    words = [F.col("w1_key").alias("w1"), F.col("w2"), F.substring_index("_rest", " ", -1).alias("w3")]
    return halves.join(pairs, match).select(*by, *words, *[c for c in others if c not in by], "c2")


def attach_last_pair_count(df: DataFrame, bigrams: DataFrame, by: Sequence[str] = (), hit: str | None = None) -> DataFrame:
    """Adds ``n2``, the count of triples starting with ``(w2, w3)``, 0 if none."""
    return _lookup(df, bigrams, {"w2": "a", "w3": "b"}, "n", "n2", by, hit=hit)


def attach_middle_word_count(df: DataFrame, unigrams: DataFrame, by: Sequence[str] = (), hit: str | None = None) -> DataFrame:
    """Adds ``c1``, the count of triples starting with ``w2``, 0 if none."""
    return _lookup(df, unigrams, {"w2": "a"}, "n", "c1", by, hit=hit)


def attach_last_word_count(df: DataFrame, unigrams: DataFrame, by: Sequence[str] = (), hit: str | None = None) -> DataFrame:
    """Adds ``n1``, the count of triples starting with ``w3``, 0 if none."""
    return _lookup(df, unigrams, {"w3": "a"}, "n", "n1", by, hit=hit)


def attach_corpus_total(df: DataFrame, total: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``c0``, the corpus total (per ``by`` group when given).

    Without groups the one-row total is a scalar subquery: Spark computes it once and
    inlines the value, with no join. Group totals go to every task, so groups must be
    few (centuries, languages), and no row is shuffled by its group.
    """
    if by:
        return _lookup(df, F.broadcast(total), {}, "c0", "c0", by)
    return df.withColumn("c0", total.select(F.col("c0").cast("bigint")).scalar())


def _carry_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fills each null of ``_last`` with the nearest value before it, across batches."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index("_last")
        column = batch.column(at)
        column = pa.concat_arrays([column[:1] if before is None else before, column])
        rows = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.arange(len(column)), 0)
        column = column.take(pa.array(np.maximum.accumulate(rows)))
        before = column[-1:]
        yield batch.set_column(at, batch.schema.field(at), column[1:])


def carry_lookup(
    probes: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    value: str,
    buckets: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Backward as-of lookup: for each probe key, ``value`` of the greatest table key <= it.

    ``probes`` holds distinct ``*by, *keys``; ``table`` holds unique ``*by, *keys`` and
    ``value``. Returns ``*by, *keys, value`` per probe, 0 when no table key of the same
    ``by`` group is at or below the probe; keys compare in the order given, each by
    code points.

    Both sides are range-partitioned together on ``*by, *keys``, so each bucket holds a
    contiguous, balanced key range, and its task carries the last table value forward over
    the sorted rows. A probe with no table key before it there takes the last
    table value of the nearest earlier bucket of its group, from a summary with one row
    per bucket and group. Keys are unique on each side, so no bucket can be dominated
    by one key.
    """
    buckets = buckets or shuffle_partitions(probes.sparkSession)
    by, keys = list(by), list(keys)
    ordered = [*by, *keys]
    known = F.struct(*by, F.col(value).cast("bigint").alias("_v")).alias("_last")
    tagged = table.select(*ordered, known, F.lit(0).alias("_probe"))
    tagged = tagged.unionByName(probes.select(*ordered, F.lit(None).cast(tagged.schema["_last"].dataType).alias("_last"), F.lit(1).alias("_probe")))
    ranged = tagged.repartitionByRange(buckets, *ordered).sortWithinPartitions(*ordered, "_probe").withColumn("_bucket", F.spark_partition_id())
    filled = ranged.mapInArrow(_carry_forward, StructType([StructField(f.name, f.dataType) for f in ranged.schema]))
    same_group = F.lit(True)
    for b in by:
        same_group = same_group & F.col(f"_last.{b}").eqNullSafe(F.col(b))
    # Saved once, so both reads below see the same bucket for every row.
    filled = materialize(filled.select(*ordered, "_bucket", "_probe", F.when(same_group, F.col("_last._v")).alias("_fill")), "asof")

    last_of_bucket = filled.groupBy("_bucket", *by).agg(
        F.max(F.when(F.col("_probe") == 0, F.struct(*keys, "_fill"))).alias("_last")
    )
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = last_of_bucket.select(
        "_bucket", *by, F.last(F.col("_last._fill"), ignorenulls=True).over(earlier).alias("_carry")
    )

    return filled.where(F.col("_probe") == 1).join(F.broadcast(carry_in), ["_bucket", *by], "left").select(
        *ordered, F.coalesce(F.col("_fill"), F.col("_carry"), F.lit(0)).cast("bigint").alias(value)
    )


PAIR, WORD = 0, 1  # kinds of key in the combined as-of lookup


def carried_counts(
    trigrams: DataFrame, bigrams: DataFrame, unigrams: DataFrame, buckets: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The pair and word tables with a row for every key that ``trigrams`` look up, saved.

    A key that starts no triple takes the nearest preceding key's count, and its ``found`` is
    false. Pairs order by first word, then second word; words by code points. Only missing keys
    go on to the as-of lookup, pairs and words together, grouped by kind (a word is the pair
    ``(word, "")``, which orders exactly as the word does).
    """
    kind, word_kind, empty = F.lit(PAIR).alias("kind"), F.lit(WORD).alias("kind"), F.lit("").alias("b")
    asked = materialize(trigrams.select(F.col("w2").alias("a"), F.col("w3").alias("b")).distinct(), "last-pairs")
    words = asked.select(F.explode(F.array("a", "b")).alias("a")).distinct()
    missing = asked.join(bigrams, ["a", "b"], "left_anti").select(kind, "a", "b")
    missing = missing.unionByName(words.join(unigrams, "a", "left_anti").select(word_kind, "a", empty))
    table = bigrams.select(kind, "a", "b", "n").unionByName(unigrams.select(word_kind, "a", empty, "n"))
    filled = materialize(carry_lookup(missing, table, ["a", "b"], "n", buckets, by=["kind"]), "carried-counts")

    def with_carried(counts: DataFrame, kind: int) -> DataFrame:
        carried = filled.where(F.col("kind") == kind).select(*counts.columns)
        return counts.withColumn("found", F.lit(True)).unionByName(carried.withColumn("found", F.lit(False)))

    return with_carried(bigrams, PAIR), with_carried(unigrams, WORD)


def attach_counts_asof(
    trigrams: DataFrame, bigrams: DataFrame, unigrams: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Adds ``n2, c1, n1`` with the carry rule: a missing key takes the nearest preceding key's count."""
    pairs, words = carried_counts(trigrams, bigrams, unigrams, buckets)
    out = attach_last_pair_count(trigrams, pairs)
    return attach_last_word_count(attach_middle_word_count(out, words), words)


def features_for_windows(windows: DataFrame, trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Prefix-mode counts for arbitrary ``(*by, w1, w2, w3)`` rows, seen in ``trigrams`` or not.

    Adds ``n3, c2, n2, c1, n1, c0``; every lookup that misses gives 0, so the smoothed
    score of an unseen triple still blends its pair and word evidence.
    """
    bigrams, unigrams = saved_prefix_counts(trigrams, by)
    out = _lookup(windows, trigrams, {"w1": "w1", "w2": "w2", "w3": "w3"}, "n3", "n3", by)
    out = _lookup(out, bigrams, {"w1": "a", "w2": "b"}, "n", "c2", by)
    out = attach_last_pair_count(out, bigrams, by)
    out = attach_middle_word_count(out, unigrams, by)
    out = attach_last_word_count(out, unigrams, by)
    return attach_corpus_total(out, corpus_total(trigrams, by), by)


def _positional(trigrams: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds ``n2, c1, n1`` by position; the word counts are joined to the pairs, which are fewer than the triples."""
    mid_pairs = trigrams.groupBy(*by, F.col("w2").alias("a"), F.col("w3").alias("b")).agg(F.sum("n3").alias("n"))
    mid_pairs = materialize(mid_pairs, "middle-pairs")
    mids = materialize(mid_pairs.groupBy(*by, "a").agg(F.sum("n").alias("n")), "middle-words")
    lasts = materialize(mid_pairs.groupBy(*by, F.col("b").alias("a")).agg(F.sum("n").alias("n")), "last-words")
    counted = _lookup(mid_pairs, mids, {"a": "a"}, "n", "c1", by, how="inner")
    counted = _lookup(counted, lasts, {"b": "a"}, "n", "n1", by, how="inner")
    counted = counted.select(*by, F.col("a").alias("w2"), F.col("b").alias("w3"), F.col("n").alias("n2"), "c1", "n1")
    return trigrams.join(counted, [*by, "w2", "w3"]).select(*trigrams.columns, "n2", "c1", "n1")


def trigram_features(
    trigrams: DataFrame,
    mode: str = "prefix",
    by: Sequence[str] = (),
    hits: bool = False,
    buckets: int | None = None,
    asked: DataFrame | None = None,
    saved: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """The full count table per triple: ``*by, w1, w2, w3, n3, c2, n2, c1, n1, c0``.

    ``asked`` holds some of the words' columns, such as contexts ``w1, w2``, and keeps only the
    triples that match one of its rows. All triples are counted, but only those kept look their
    counts up. ``saved`` are the tables of :func:`saved_prefix_counts`, if there are any yet.

    With ``hits`` (not in positional mode) it also returns ``hit_n2, hit_c1, hit_n1``: whether
    each lookup found its own key, since a key can exist with a count of 0.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    by = list(by)
    base = trigrams.select(*by, "w1", "w2", "w3", F.col("n3").cast("bigint").alias("n3"))
    if mode == "carry" and by:
        raise ValueError("carry mode takes no grouping keys")
    hits = hits and mode != "positional"
    kept = base if asked is None else base.join(asked, asked.columns, "left_semi")
    if mode == "positional":
        total = corpus_total(base, by)
        out = _positional(attach_context_count(base, materialize(bigram_prefix_counts(base, by), "pair-counts"), by), by)
        out = out if asked is None else out.join(asked, asked.columns, "left_semi")
    else:
        bigrams, unigrams = saved or saved_prefix_counts(base, by)
        # First words' counts add up to the triples' total, and their table is far smaller.
        total = corpus_total(unigrams.withColumnRenamed("n", "n3"), by)
        pairs, words = carried_counts(kept, bigrams, unigrams, buckets) if mode == "carry" else (bigrams, unigrams)
        out = attach_last_word_count(_pack(kept), words, by, hit="hit_n1" if hits else None)
        out = attach_middle_word_count(out, words, by, hit="hit_c1" if hits else None)
        out = attach_last_pair_count(out, pairs, by, hit="hit_n2" if hits else None)
        # Last, so that the triples of a context are together for those who rank them.
        # The pairs are the ones just looked up, so their shuffle serves both.
        out = attach_context_count(out, bigrams if hits else pairs, by)
    out = attach_corpus_total(out, total, by)
    return out.select(*by, "w1", "w2", "w3", *FEATURE_COLUMNS, *(["hit_n2", "hit_c1", "hit_n1"] if hits else []))
