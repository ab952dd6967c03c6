"""Named queries: functions that take a SparkSession and a folder of tables and return one DataFrame.

Each module has a companion ``*_sql`` module with reference implementations in plain DuckDB SQL, which are
not optimized for scale. The tests check that both produce the same results.
"""
