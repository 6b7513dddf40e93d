"""Spark-native analytics over batch-pipeline projects.

The library reads a deployment service's raw tables (project catalogue, git
history, project trees, staged configuration, deploy requests, recorded
scheduler state, run and action feeds, storage listings) and turns them into
the tables a pipeline team works with: extracted coordinators, datasets and
events, validation and link errors, rendered templates, lineage graphs,
expected and missing dataset instances, reconciled deploy commands and run
history. Every operator is a DataFrame-in, DataFrame-out function.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

# The package's pandas UDFs are pickled by value, so executors need no
# installed copy of the package to run them.
import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
