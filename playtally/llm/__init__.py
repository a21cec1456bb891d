"""Corpus preprocessing for LLM training: filtering, deduplication, mixing and sequence packing.

Operators take and return DataFrames. ``queries`` applies each of them to a directory of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
