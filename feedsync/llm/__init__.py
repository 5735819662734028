"""Preparation of text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames, and the
jobs that apply it to a folder of tables. Code that runs inside tasks travels with the
task, so executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
