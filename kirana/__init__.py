"""kirana: retail sales analytics as Spark DataFrame jobs.

The package turns raw shop exports (order lines, a product catalogue, its
category list, a second retailer's order workbook and a state lookup) into
cleaned tables, sales reports, distribution statistics and fitted models.

Layout:

* ``functions``  - column expressions (price and date parsing, age bands, ...)
* ``operators``  - ``DataFrame -> DataFrame`` building blocks (cleaning,
  encoding, quantiles, joins, profiling, ranking, distributions, sampling)
* ``models``     - MLlib regression and k-means wrappers with their metrics
* ``sources``    - readers and writers (Parquet tables, CSV, workbooks)
* ``plans``      - the named jobs; each takes ``(spark, folder)`` and returns a
  DataFrame
* ``streaming``  - Structured Streaming versions of the ingest and reports
"""

__all__ = ["functions", "operators", "models", "sources", "plans", "streaming"]
