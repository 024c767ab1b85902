"""Operators that prepare text for training language models.

A *corpus* is a DataFrame with an integer ``doc_id`` column, a ``text`` column and any extra columns.
When an operator passes extra columns through, its output columns overwrite any with the same name.
Each text is processed in full, so task memory scales with the longest text. Operators that send
text to Python workers lower the session's Arrow batch size unless it has been set explicitly.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
