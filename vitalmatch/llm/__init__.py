"""Operators that turn a raw text corpus into training data for language models.

Unless its docstring says otherwise, an operator returns its input rows with result columns added.
It reads only the columns passed to it by name. Other columns pass through unchanged, except that
a result column overwrites one of the same name. Empty input produces an empty result with the
usual schema. Offsets are zero-based code point positions, and a span's end is exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
