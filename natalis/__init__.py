"""natalis: birth-registry analytics on Apache Spark.

Loads raw live-birth records, types and de-duplicates them, builds a star
schema (time, geography, mother and clinical dimensions around a birth fact),
and computes perinatal classifications, epidemiology and care-quality marts,
dashboard reports, alerts, data-quality checks and build monitoring.

Every operator is a DataFrame -> DataFrame or Column -> Column function built
from Spark's own expressions, so Catalyst can prune, push down and fuse them.
"""

__version__ = "0.1.0"
