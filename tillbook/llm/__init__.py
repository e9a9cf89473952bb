"""Text preparation for LLM training: filtering, deduplication, scoring, search, tokenization, mixing and sharding.

Most operators take a DataFrame with ``doc_id`` and ``text`` columns. They process each document without truncation,
in time and memory that never grow quadratically with its length. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
