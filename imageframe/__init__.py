"""imageframe: labelled image and tensor tables on Spark.

The package turns raw manifests and image listings into model-ready sample
tables, derives features, draws repeatable samples and batches, trains and
scores small convolutional classifiers, and compares training runs.  Every
job is a Spark DataFrame plan; dense tensor math runs in Arrow batches with
NumPy inside Spark tasks.

Subpackages:

* ``sources``   - table readers and writers, manifest and metric file parsing,
  image catalog, checkpoint (parameter) tables, snapshot tables for merges.
* ``functions`` - column expressions: seeded hashes, tensor helpers, and the
  NumPy kernels used inside Arrow batches.
* ``operators`` - DataFrame-to-DataFrame operators (prepare, features,
  sampling, metrics, scoring, training, run logs, reports).
* ``plans``     - end-to-end jobs of the form ``job(spark, data_dir)`` that
  read the input tables from a folder and return a result DataFrame.
* ``streaming`` - Structured Streaming versions of the ingest and
  monitoring jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
