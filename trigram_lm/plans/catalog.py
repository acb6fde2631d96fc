"""The runnable jobs by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trigram_lm.plans import corpus_jobs, prior_jobs, request_jobs, smoothing_jobs, text_jobs, word_jobs

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every batch job that takes ``(spark, data_dir)``, by name."""
    found: dict[str, Job] = {}
    for module in (corpus_jobs, text_jobs, request_jobs, prior_jobs, smoothing_jobs, word_jobs):
        for name in getattr(module, "__all__", ()):
            found[name.removesuffix("_job")] = getattr(module, name)
    return found
