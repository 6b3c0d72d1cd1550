"""Operators that prepare text and embeddings as training data for language models.

Functions that run on executors are shipped by value, so a cluster needs numpy
and pyarrow on its machines but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
