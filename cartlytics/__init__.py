"""Cart analytics on Spark.

Archives shop cart events, reduces them to per-cart warehouse rows and ML
feature rows in batch or with Structured Streaming, audits cart contents,
and trains, evaluates and applies a cart-abandonment classifier with MLlib.
All work is expressed with the DataFrame API so Catalyst plans it.
"""

__version__ = "0.1.0"
