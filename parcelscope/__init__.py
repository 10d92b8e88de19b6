"""parcelscope: late-delivery analytics for marketplace orders on Apache Spark.

The package joins raw marketplace extracts (orders, items, reviews, payments,
buyers, sellers, products, geolocation) into an item-grain base table, labels
late deliveries, profiles them, derives delivery features and trains and
explains delay classifiers. Everything is expressed with the DataFrame API so
that Catalyst plans the work and it scales out with the cluster.

Sub-packages:

* ``sources``   - declared schemas, readers and writers.
* ``functions`` - column expressions (day arithmetic, geodesic distance,
                  bucketing, reproducible row hashes).
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``plans``     - the composed jobs (bases, reports, modelling, exports).
* ``ml``        - model fitting, tuning, explanation and text vectors.
* ``streaming`` - incremental versions of the ingest and rate jobs.
"""

__version__ = "0.1.0"
