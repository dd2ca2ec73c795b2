"""Clean, cluster and report on tables of nutrition measures with Spark.

The package is a set of DataFrame functions that compose with ``df.transform``:

* ``functions``  column expressions (sign tests, strict number parsing, distances)
* ``operators``  DataFrame-to-DataFrame steps (cleaning, scoring, keys, statistics)
* ``sources``    readers and writers (CSV, Parquet tables, saved models)
* ``plans``      whole jobs and reports, each a function of ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the landing and scoring jobs
"""

from tabcluster.schemas import FEATURES

__all__ = ["FEATURES"]
