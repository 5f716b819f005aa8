"""Predefined queries that take ``(spark, data_dir)`` and run the operators and jobs on a directory of tables.

"Now" is the timestamp of the latest payment in the directory. Queries that write tables, models or reports
save them to a new directory under ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql``
with equivalent DuckDB SQL wherever the query can be expressed in SQL, and the tests compare their results.
"""
