"""Text corpus preprocessing for language-model training.

Every operator takes and returns DataFrames, and ``queries`` applies each to the tables of a
source. All operators follow these conventions unless their docstrings state otherwise:

- Each input row produces one output row, so duplicates are preserved and empty input yields
  empty output. Rows that share an id are each evaluated on their own text.
- Null text is treated as empty, and null ids are passed through.
- Texts are processed in full, regardless of length.
- Columns that an operator does not read are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
