"""townscope: a Spark-native neighbourhood facility warehouse and recommender.

The package turns raw facility files, open-data API pages, neighbourhood
statistics and a request log into a dated warehouse, a neighbourhood-by-facility
count matrix, scaled features, clusters and recommendations for whole tables of
users.  Everything runs as lazy DataFrame plans; only small model parameters
(quantiles, principal axes, centroids) are ever brought to the Spark driver.

Layout:
    sources/    readers and writers: parquet tables, API pages, CSV, JDBC, sinks
    functions/  column expressions: address parsing, cleaning, geodesy
    operators/  reusable DataFrame -> DataFrame steps (joins, ranking, stats, ML)
    plans/      the warehouse, mart, matrix, model and serving jobs
    streaming/  Structured Streaming jobs over the request log
    jobs.py     one callable per job, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
