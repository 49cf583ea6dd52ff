"""Prepare text corpora for LLM training: extraction, filtering, deduplication and encoding.

Row-level operators add their columns to the input DataFrame, replacing any with the same names.
Operators that compare rows read only the specified columns and return results keyed by id.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and models by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
