"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and sharding.

Operators take and return DataFrames. Documents are rows with a ``doc_id`` and a ``text``. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
