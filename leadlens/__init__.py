"""Lead scoring analytics on Spark.

Profiles a table of sales leads, derives model features, trains and compares
classifiers with MLlib, scores batches and streams of new leads with priority
tiers, and produces the KPI, breakdown, ranking and search tables a sales
dashboard reads.  Every operator takes and returns DataFrames; the ``plans``
package wires them to tables stored as Parquet.
"""

__version__ = "0.1.0"
