"""txnguard: card-payment fraud analytics on Spark.

Every operator is a function from DataFrame (or Column) to DataFrame (or Column), so
the same code runs on batch tables, on streaming frames and on clusters of any size.
Composed jobs that read named tables from a folder live in :mod:`txnguard.plans` and
:mod:`txnguard.streaming`.
"""

__version__ = "0.1.0"
