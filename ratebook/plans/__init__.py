"""Jobs: each reads the stored tables of a folder and returns (or writes) a result.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the tables as
``{name}.parquet``. Jobs that write also take or create a store (see
``plans.store``) under the session's shared checkpoint folder.
"""
