"""fleetline: Spark jobs that prepare and profile vehicle telemetry feeds.

The library is a set of DataFrame -> DataFrame and Column -> Column functions
built on Spark's own expressions.  The caller owns the SparkSession; every job
takes its inputs as DataFrames or paths and returns DataFrames.

Packages:

* ``fleetline.functions`` - column expressions (stripping, suffix matching,
  lenient number parsing, epoch handling, WKT parsing).
* ``fleetline.sources``   - readers for the delivered feeds and the boundary
  catalog, and CSV sinks.
* ``fleetline.operators`` - reusable table operations (ids, shards, matching,
  containment, profiling, de-duplication, time, graph and clustering work).
* ``fleetline.plans``     - end-to-end jobs and the named queries built on them.
* ``fleetline.streaming`` - Structured Streaming versions of the jobs for feeds
  that arrive file by file.
"""

__all__ = ["schema"]
