"""Text corpus preprocessing for language model training.

The operators take DataFrames. Documents have an integer ``doc_id`` and a ``text``; either may be
null or duplicated. Embeddings have an integer ``vec_id`` and a numeric array. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
