"""churnkit: customer-retention analytics on Spark.

Profiles customer tables, cleans and encodes them, splits them
reproducibly, tunes and evaluates MLlib tree classifiers, records runs and
published model versions, scores request tables and streams, and watches the
prediction log for drift. Every operator is a DataFrame-to-DataFrame function
or a ``pyspark.ml`` stage, so Catalyst plans the work and it runs wherever the
session runs.
"""

__all__ = ["session", "spec"]
