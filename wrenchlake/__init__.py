"""Workshop analytics on Spark.

Fault, repair and service records of a vehicle workshop are loaded as Spark
DataFrames, checked for quality, summarised by category, fault code, car model
and month, and used to recommend repairs, routine services and priced parts for
whole tables of requests at once.  Every operator is a function from DataFrames
to a DataFrame built from Spark's own relational operators, so Catalyst plans
and distributes the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
