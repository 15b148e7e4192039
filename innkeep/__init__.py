"""innkeep: lodging reservation analytics on Apache Spark.

The library works on DataFrames of rooms, stored stays, booking requests,
answers to offers and search criteria.  Every job is a function from
DataFrames to a DataFrame built only from Spark's built-in operators, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
