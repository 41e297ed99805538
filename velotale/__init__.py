"""velotale: ride-route analytics and place storytelling on Apache Spark.

The library turns landed fitness-service exports (activities, GPS tracks,
detail payloads) and a text-model call log into tables: each athlete's latest
ride and the ordered places it passed, route summaries, place statistics,
model request tables, reply caches and JSON story records.  Every job is a
DataFrame-in, DataFrame-out function, so jobs compose with
``DataFrame.transform`` and run unchanged from a laptop to a cluster.

Subpackages:

* ``sources``   -- table schemas, readers and JSON/Parquet writers.
* ``functions`` -- column expressions (text, hashing, geometry, labels).
* ``operators`` -- the building blocks (latest versions, thinning, place
  lookup, routes, payload parsing, call-log statistics, enrichment, graphs).
* ``plans``     -- complete jobs over a folder of tables, one per report.
* ``streaming`` -- incremental upserts of the same tables from file streams.

``python -m velotale --list`` lists the jobs; ``python -m velotale JOB BASE
OUT`` runs one and writes its result.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python helpers (pandas UDFs, partition functions) with
# the task by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
