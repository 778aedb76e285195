"""skewstar: skew-aware analytics over a sales star schema on Apache Spark.

The library works on three tables (a product catalog, a small seller list and
a large, heavily skewed fact table of sale orders) plus a feed of CSV batch
files waiting to be ingested.  Every job is expressed with the DataFrame API
so that Catalyst and adaptive execution choose the physical plan; the few
places that need logic of their own (salting hot keys, per-product standing,
iterated hashing, heavy-hitter sketches, data generation) are written as
compositions of built-in operators or Arrow-batched pandas functions.

Packages:

* ``sources``   -- table readers, CSV and Parquet sinks, feed ingest
* ``functions`` -- column expressions (hashing, safe ratios)
* ``operators`` -- DataFrame-to-DataFrame building blocks (skew, ranking,
  aggregation, sketches, deduplication, generation)
* ``plans``     -- end-to-end jobs that read a table folder and return a
  DataFrame
* ``streaming`` -- Structured Streaming versions of the ingest and
  aggregation jobs
"""
