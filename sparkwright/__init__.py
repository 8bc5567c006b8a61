"""sparkwright: DataFrame operators and jobs for profiling, cleaning, featurising and modelling tables on Spark.

Subpackages:

* ``sources``   -- reading and writing tables, ranking text files, cached stages.
* ``functions`` -- Column expressions (hashing, number and date parsing, text).
* ``operators`` -- DataFrame -> DataFrame building blocks (profiling, statistics,
  cleaning, encoding, splitting, models, evaluation).
* ``plans``     -- the end-to-end jobs and reports built from the operators.
* ``streaming`` -- Structured Streaming ingestion and incremental aggregates.
"""

__version__ = "0.1.0"
