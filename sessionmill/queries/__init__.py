"""Jobs and reports exposed as functions of ``(spark, data_dir)`` that run on a ``Snapshot``.

Reports read the snapshot directly. Jobs that write run in a ``Sandbox`` and return what they wrote
there, so the snapshot is never modified. Each module has a ``<module>_sql`` counterpart with
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
