"""larder: a retail sales warehouse built on Spark DataFrames.

The package turns operational order extracts (customers, stores, products,
orders, order lines, customer change exports, a point-of-sale staging feed and
a load audit log) into sales reports, a star schema with a fiscal calendar and
Type 2 customer history, incrementally loaded facts, dead-letter validation,
data-quality reports and load monitoring.

Layout:

* ``larder.sources``    typed reads of the extracts, sinks and table layouts,
                        the small table catalog used for atomic publishes, and
                        the synthetic data generator.
* ``larder.functions``  column expressions (UTC calendar parts, exact money
                        rounding, row-to-JSON).
* ``larder.operators``  DataFrame-to-DataFrame building blocks (sales
                        aggregates, surrogate keys, SCD2, point-in-time joins,
                        rule checks).
* ``larder.plans``      runnable jobs ``(spark, source_dir, ...)`` that read the
                        extracts, wire operators together and write results.
* ``larder.streaming``  Structured Streaming jobs over the staging feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
