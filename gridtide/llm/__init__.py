"""Training data preparation for language models: extraction, filtering, deduplication, mixing and tokenization.

Document operators read `doc_id` and `text`, plus `lang` and `source` where documented. Other columns are
ignored or passed through. An input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so executors don't need gridtide installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
