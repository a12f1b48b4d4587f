"""tripworks: trip-record analytics on Spark.

Raw taxi trips are conformed to a bronze layer, cleaned into silver, given
pickup and dropoff zones in gold, and summarised into reports that can be
stored as Parquet tables or published as document collections.  Every step
is a ``DataFrame -> DataFrame`` function, so Catalyst plans the whole chain
and the work runs on the executors.
"""

__version__ = "0.1.0"
