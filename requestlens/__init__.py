"""requestlens: service-request analytics on Spark.

Cleans raw request exports into a typed table, reports volumes and
resolution times, clusters postal areas by their complaint mix and trains
models that predict how long a request takes to close. Every operator takes
and returns DataFrames, so the work stays on the cluster.
"""

__version__ = "0.1.0"
