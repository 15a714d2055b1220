"""Text corpus preparation for language-model training: archiving, filtering, deduplication, encoding and packing.

Code that runs inside tasks is pickled by value, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
