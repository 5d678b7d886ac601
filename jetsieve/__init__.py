"""Spark jobs for airline reviews, friend graphs, point clouds and passenger cohorts.

Each layer depends only on those listed before it: ``functions`` provides column expressions, ``core`` generic
utilities, ``sources`` file formats and stored tables, ``operators`` and ``models`` DataFrame transformations,
``streaming`` incremental table updates, and ``plans`` composes them into jobs that take input and output paths.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
