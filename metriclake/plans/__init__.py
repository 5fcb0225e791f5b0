"""Named queries over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``tower_readings``, ``landing_files``, ``run_log``,
``source_manifest`` as Parquet) and returns a DataFrame.  They are thin
compositions of the operators, with the job's default settings.
"""
