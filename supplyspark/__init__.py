"""Supply-chain lakehouse on Spark.

Raw purchase orders, goods receipts and stock issues are landed as bronze
tables, conformed into silver (with a quarantine for bad receipts), modelled
as a gold star schema and reported on: supplier delivery performance
(on time, in full, lead time) and monthly stock balances.  Every step is a
DataFrame transformation, so Catalyst plans it and Spark runs it at scale.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
