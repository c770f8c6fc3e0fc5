"""Ready-made jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Streaming
jobs really run a Structured Streaming query over the stored log (until
everything available is processed) into a fresh folder below
``spark.checkpoint.dir`` and return what it produced.
"""
