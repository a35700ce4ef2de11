"""tradelens: Spark jobs for cleaning, profiling and enriching crawled marketplace adverts.

The library is organised as
  sources    reading and writing tables (Parquet, CSV, JSON) with explicit save modes
  functions  column expressions (name repair, missing-value tests, text keys, time parsing)
  operators  DataFrame -> DataFrame building blocks (cleaning, profiling, joins, tagging, ...)
  plans      the named jobs over the advert, taxonomy, common-name and use tables
  streaming  Structured Streaming versions of the ingest, upsert, tagging and alert jobs
"""

__version__ = "0.1.0"
