"""Prepare text for training language models: filter, deduplicate, decontaminate, tokenize and shard it.

Operators read only the columns passed to them by name, so other input columns never collide with
their internal ones. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
