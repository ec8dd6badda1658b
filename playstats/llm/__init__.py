"""Prepare a text corpus for language model training: filtering, deduplication, mixing and output.

Nothing else in the library depends on this package. Its task code is pickled by value and shipped with each job,
so executors need the third-party dependencies installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
