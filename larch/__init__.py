"""larch: warehouse jobs on Spark DataFrames.

Loading (Parquet, CSV, JDBC, files), relational marts, table maintenance
(DML, merge, slowly changing dimensions, change capture, audit, history),
data-quality gates and column functions, all expressed as DataFrame plans so
that Catalyst and adaptive execution choose the physical strategy.
"""

import sys

from pyspark import cloudpickle

# The few Python functions that run inside tasks (the type-2 fold, the Arrow
# name tag) are shipped with the task by value, so executors need no copy of
# this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
