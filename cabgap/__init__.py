"""cabgap: where and when taxi demand outruns vacant supply, as Spark jobs.

The library labels GPS pings occupied or free against trip records, matches
pickups, free pings and e-hail requests to their nearest tax lot, rolls the
counts up per lot and hour, and derives demand-to-supply ("unmet") ratios,
rankings, buckets, land-use breakdowns, time profiles and map layers.

Layout:
  sources/    readers, validators and writers of the raw feeds and tables
  functions/  column expressions (time parsing, projection, WKT, calendar)
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs and reports taking (spark, data_dir)
  streaming/  Structured Streaming versions of the jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
