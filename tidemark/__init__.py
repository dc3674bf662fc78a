"""tidemark: reconciliation of a master book of records against dated quote feeds, on Spark.

The package is organised the way a Spark job is: ``sources`` reads and writes tables,
``functions`` holds column expressions, ``operators`` holds DataFrame-to-DataFrame building
blocks (filters, snapshots, latest-per-key, change detection, history analytics), ``plans``
composes them into the catastrophe-bond book queries and reporting jobs, and ``streaming``
keeps the same results up to date from arriving feed files.
"""

from tidemark.config import RunParams

__all__ = ["RunParams"]
