"""txguard: payment-fraud analytics on Spark.

Cleans raw card transactions, derives calendar flags, trailing customer
spending and delayed terminal risk, scores logistic fraud models with frozen
or freshly fitted weights, and moves scoring records through message topics,
in batch and in Structured Streaming.

Subpackages:

* ``sources``   -- CSV, Parquet and message-topic readers and writers.
* ``functions`` -- column expressions: time parts, JSON codecs, model margins.
* ``operators`` -- DataFrame -> DataFrame steps: cleaning, windows, features,
  selection, metrics, models, messages.
* ``plans``     -- whole jobs over a folder of tables, each returning a
  DataFrame.
* ``streaming`` -- restartable streaming versions of cleaning and scoring.
"""

__version__ = "0.1.0"
