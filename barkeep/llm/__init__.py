"""Operators that prepare text, page and vector tables as training data.

Each module holds one operation as functions from DataFrame to DataFrame;
:mod:`barkeep.llm.queries` applies them to a folder of tables. Nothing else in
the library imports this package.

Functions that run in Python workers are sent there whole, so executors need
numpy and pyarrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
