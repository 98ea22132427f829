"""Text corpus preparation for language-model training: filters, classifiers, deduplication and mixing.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value, so executors need NumPy and PyArrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
