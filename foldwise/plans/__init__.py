"""Jobs: each reads the tables of one folder and returns a result DataFrame.

A job takes ``(spark, base_dir)``; ``base_dir`` holds the Parquet tables
(``run_log``, ``subscribers``, ``predictions``, ``search_space``,
``parameter_classes``).  Jobs that must store intermediate tables write them
under the session's checkpoint folder and read them back.
"""
