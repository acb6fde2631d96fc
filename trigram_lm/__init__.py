"""Smoothed trigram language models built from n-gram corpora with Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and writers),
``operators`` (DataFrame steps), ``plans`` (jobs over a data folder) and
``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
