"""Jobs over a folder of input tables.

Each public job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs
that store tables write them under :func:`ridelake.plans.common.lake_root`.
"""
