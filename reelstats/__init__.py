"""reelstats: film-rating analytics as Spark DataFrame jobs.

Operators take and return DataFrames and stay lazy; the jobs in
``reelstats.plans`` compose them from the raw rating log, the film catalog
and the two text feeds.

The few Python functions that run on executors (pandas UDFs over aggregated
rows, per-group model code) are shipped by value, so executors need no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
