"""NumPy kernels for the few steps that SQL cannot express. Each processes one Arrow batch inside a task.

Spark selects, joins, partitions and ranks the rows; a kernel only compares the sequences within each row.
"""

import sys

from pyspark import cloudpickle

from readflow import options

# Pickle the kernels by value into the task closure so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(options)
