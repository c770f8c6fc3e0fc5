"""Trade clearing and streaming analytics on Apache Spark.

The library parses trade messages, attaches each party's booking unit from a
reference map, computes exact clearing amounts, splits trades into balanced
signed legs and keeps running totals per security.  Every operator is a plain
``DataFrame -> DataFrame`` function, so the same code serves batch tables and
Structured Streaming queries.

Layout:

* ``tradeflow.schemas``   - one declaration per record type
* ``tradeflow.sources``   - topic logs, tables, text files (batch and stream)
* ``tradeflow.sinks``     - topic publishing, typed tables, quarantine tables
* ``tradeflow.functions`` - column expressions (keys, money, JSON, text)
* ``tradeflow.operators`` - DataFrame operators (parsing, lookup, clearing, ...)
* ``tradeflow.streaming`` - running queries: triggers, checkpoints, sinks
* ``tradeflow.plans``     - ready-made jobs over a folder of tables
"""

__version__ = "0.1.0"
