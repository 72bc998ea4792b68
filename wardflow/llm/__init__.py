"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text``; ``jobs`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
