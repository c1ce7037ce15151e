"""driftlens: feature-drift monitoring and model evaluation on Spark.

The package is organised as plain functions from DataFrames to DataFrames:

* ``driftlens.sources``   -- table, day-partition, JSON, text and SQL inputs
* ``driftlens.functions`` -- column functions (decoders, drift measures, formatting)
* ``driftlens.operators`` -- profiles, drift comparisons, alerts, AUC, text jobs
* ``driftlens.plans``     -- ready-to-run jobs over a folder of tables
* ``driftlens.streaming`` -- the same jobs fed by Structured Streaming
"""

__version__ = "0.1.0"
