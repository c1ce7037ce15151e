"""Ready-to-run jobs over a folder of parquet tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``model_log``, ``coupon_offers``, ``redemptions``, ``offline_profile``,
``online_profile``, ``drift_rules``, ``feature_slots``, ``text_lines``,
``delimited_lines``), plus the job's own parameters, and returns a
DataFrame.  Jobs that keep results write them below the shared folder
named by ``spark.checkpoint.dir``.
"""
