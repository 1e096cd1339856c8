"""Retail analytics on Spark.

Order-line sales reporting, a star-schema load, invoice staging, RFM segmentation,
entry-product cohorts and card-fee reporting, written as DataFrame transformations so
that Catalyst plans them and they scale with the cluster.

Layout:

* ``mercato.sources``    table schemas, typed readers and the work folder for written tables
* ``mercato.functions``  shared column expressions and distributed ranking helpers
* ``mercato.operators``  DataFrame-to-DataFrame operators, grouped by subject
* ``mercato.plans``      one function per report or job, taking ``(spark, data_dir)``
* ``mercato.streaming``  Structured Streaming jobs over the invoice, card and return feeds
"""

__version__ = "0.1.0"
