"""Text corpus preparation for language model training: filtering, deduplication, mixing, search and tokenization.

Operators take a DataFrame with an integer `doc_id` and a `text` column. Those that add columns overwrite input columns
of the same name and preserve all others. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
