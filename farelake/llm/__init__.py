"""Prepare text corpora for language model training: extract, filter, deduplicate, encode, pack.

Every operator works on whole texts and whole tables. Added columns overwrite input columns of the
same name; any other extra column is passed through or dropped, and never read.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
