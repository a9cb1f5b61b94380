"""Text corpus preparation for LLM training: filtering, deduplication, scrubbing, formatting and layout.

Documents are rows with an integer `doc_id` and a `text` column. Nothing else in firmline depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
