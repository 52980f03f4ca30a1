"""shoal: fishery trade statistics on Spark.

Loads the yearly trade value and quantity files and their two code lists,
stages and joins them into one analysis table, builds the exporter and price
marts, checks them, and answers ranking, price, growth and market-share
questions -- all as Spark DataFrame jobs.

Layout:
    sources    reading source files and storing tables
    functions  column expressions shared by the operators
    operators  DataFrame -> DataFrame steps (staging, marts, checks, questions)
    plans      multi-step jobs (refresh, incremental rebuilds, ad-hoc SQL)
    streaming  Structured Streaming versions of the ingest and combine steps
    jobs       one function per named job, taking (spark, source_dir)
"""

__version__ = "0.1.0"
