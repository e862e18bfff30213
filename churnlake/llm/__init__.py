"""Text corpus preprocessing for language model training.

The operators take DataFrames and the names of their ID and text columns. An ID is an integer that
identifies one text, though duplicate rows are allowed. Output columns overwrite input columns of
the same name; other input columns never affect the result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
