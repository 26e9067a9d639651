"""Text and embedding preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Document operators take a DataFrame with a bigint ``doc_id`` and a string ``text`` column. Vector
operators take one with a bigint ``vec_id`` and an array ``embedding`` column. :mod:`tillwright.llm.queries`
applies each operator to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
