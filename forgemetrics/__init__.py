"""forgemetrics: community activity metrics for an open-source organisation, computed on Spark.

The package turns raw landings from a code host (repository listings, collaborators, pull
requests, the issue feed), a Q&A site (questions) and a package index (download log and
download reports) into typed, deduplicated tables and reports, and publishes them as
snapshot tables for Spark SQL.

Layout:

* ``functions``  column expressions shared by all jobs (time parsing, text rules, JSON checks)
* ``sources``    readers: landed Parquet tables, recorded listing pages, live transports
* ``operators``  DataFrame -> DataFrame building blocks (current state, flattening, counts)
* ``plans``      the reports and refresh jobs, each a function of (spark, data_dir)
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``catalog``    publishing: databases, snapshot tables, per-repository views
"""

import sys

from pyspark import cloudpickle as _cloudpickle

from forgemetrics.config import MetricsConfig

# Python tasks (pandas UDFs, mapInPandas) carry this package's functions by value, so
# executors run them without the package being installed there.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["MetricsConfig"]
