"""creditlake: a Spark-native monthly credit-risk data engine.

Raw monthly feeds of a consumer-lending book (loans, clickstream, customer
attributes and financials) flow through bronze, silver and gold layers into a
label store of days-past-due defaults and a point-in-time feature store. The
same DataFrame operators profile and validate the feeds, and ``creditlake.ml``
trains, evaluates and batch-scores a default model with Spark ML.

Every operator is a DataFrame transformation: the run month is a column, not a
loop variable, so one plan covers any number of months.
"""

__version__ = "0.1.0"
