"""Preparation of text corpora for language-model training.

Each module holds one operator, written against plain DataFrames, and the
ready-made query that applies it to a folder of Parquet tables.

The functions that run in Python workers are sent with each job, so the
package needs to be installed only where the Spark application starts.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
