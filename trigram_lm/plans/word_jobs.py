"""Jobs that study the corpus's words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigram_lm.operators.word_classes import word_classes
from trigram_lm.operators.word_use import collocations, use_periods
from trigram_lm.plans.corpus_jobs import saved_corpus_trigrams, valid_records

__all__ = ["find_collocations", "group_words_into_classes", "word_use_periods"]


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs that stand together more often than chance has it: names, set phrases."""
    return collocations(saved_corpus_trigrams(spark, data_dir))


def group_words_into_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty classes of words that stand next to similar words, so that rare words can borrow from common ones."""
    return word_classes(saved_corpus_trigrams(spark, data_dir))


def word_use_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each word was in and out of fashion: its use over the years, divided into steady periods."""
    return use_periods(valid_records(spark, data_dir))
