"""Job entry points. Each takes ``(spark, data_dir)`` and runs a job on the datasets in that folder.

Jobs that write tables use a new database under the scratch folder and return the rows read back from it;
the data folder is never modified. Where a result can be expressed in SQL, a ``*_SQL`` constant next to the function
holds a DuckDB reference query, written for clarity rather than scale. The tests compare the two results.
"""
