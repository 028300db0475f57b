"""Operators for preparing language-model training data: archives, language and quality models,
near-duplicate detection, decontamination, URL rules, mixing, fingerprints, shards, hard negatives and
spelling variants.

Each module holds one operator with a general interface.  Most have a report function of
``(spark, data_dir)`` too, which applies it to the stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
