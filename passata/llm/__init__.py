"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- An operator that annotates rows returns every input row with all of its columns. An output column
  overwrites an input column of the same name; no other names are reserved.
- Ids are integers. Empty input produces an empty result with the usual schema.
- Inputs may be scanned more than once, so they must be deterministic.
- Intermediate results are written to ``spark.checkpoint.dir`` and survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
