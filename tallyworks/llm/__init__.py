"""Operators that prepare a text corpus for training a language model.

Each operator has its own module, and ``queries`` applies them to a folder of tables. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
