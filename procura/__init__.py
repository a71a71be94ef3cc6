"""Procurement and inventory analytics on Spark.

Every operator takes DataFrames and returns a DataFrame; nothing is collected
to the Spark driver. Products (``spgz_name``) are processed all at once, so asking
for one product is a filter on the result, which Catalyst pushes below the
aggregates and windows.
"""

from procura.constants import AS_OF, UNKNOWN

__all__ = ["AS_OF", "UNKNOWN"]
