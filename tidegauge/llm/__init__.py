"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package, and only this package requires ``tokenizers`` and ``xxhash``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need tidegauge installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
