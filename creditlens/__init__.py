"""creditlens: consumer credit-risk and card-spending analytics on Spark.

The package turns a bank's borrower snapshots, card transaction feed, loans,
what-if scenarios, logged service requests and text-model replies into
DataFrames: validated and de-duplicated tables, boosted-tree delinquency
scores with reasons, what-if re-scoring, peer spending comparisons, batch
commentary through a pluggable text model, and portfolio reports.

Every public operator takes and returns DataFrames.  Queries that read a
folder of tables take ``(spark, root)`` where ``root`` holds one
``<table>.parquet`` per table.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
