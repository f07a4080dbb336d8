"""stemline: land, validate, profile, train on and score specimen readings with Spark.

The library is a set of DataFrame-to-DataFrame functions. Message logs arrive as
batch tables or streams, are parsed with one declared payload schema, landed to
Parquet or upserted into keyed tables, and used to train and apply ``pyspark.ml``
classifiers. Everything runs inside Spark; only model parameters and one-row
metrics ever reach the Spark driver.
"""

__all__ = ["config"]
