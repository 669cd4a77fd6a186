"""roadlens: telemetry features, driver risk scoring and data preparation on Spark.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark's own
expressions, so Catalyst can prune columns, push filters into the Parquet scan and
plan partial aggregates.  Statistics that later steps depend on (medians, fences,
vocabularies, scaling constants) are computed by one aggregate job each and then
applied as projections or small joins.
"""

__version__ = "0.1.0"
