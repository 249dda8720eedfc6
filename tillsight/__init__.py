"""tillsight: retail analytics on Spark.

Composable DataFrame operators and ready-made jobs for holiday-season sales
reporting, sales-dashboard tables, recency/frequency/monetary customer
segmentation, commercial real-estate market segmentation and point-of-sale
feed ingestion (batch and streaming).

Every operator takes and returns Spark DataFrames (or builds ``Column``
expressions), so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
