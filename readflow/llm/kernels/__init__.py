"""Numpy helpers that the corpus operators run inside tasks, each on one bounded batch or block of rows."""

import sys

from pyspark import cloudpickle

# Tasks receive the kernels with their closure, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
