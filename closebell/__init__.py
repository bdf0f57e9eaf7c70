"""End-of-day fund prices on Spark: keep the store current, then report on performance and risk."""

import sys

from pyspark import cloudpickle

from closebell.settings import Settings

__all__ = ["Settings"]

# Pickle by value so the few numeric helpers that run on executors are serialised with the task.
# Executors need numpy, pandas and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
