"""Operators that turn a text corpus into training data for language models.

Operators read ``doc_id`` and ``text`` unless documented otherwise. Output columns overwrite input
columns of the same name, and all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
