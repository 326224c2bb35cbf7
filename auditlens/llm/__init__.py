"""Operators that prepare document corpora for training language models.

Nothing else in the library imports this package. :mod:`auditlens.llm.jobs` holds the jobs that read the
stored tables; every other module holds one operator over DataFrames.
"""

import sys

from pyspark import cloudpickle

# The functions that run inside tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
