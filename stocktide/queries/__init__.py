"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` is a directory of input tables (see :class:`stocktide.sources.inputs.Inputs`). Queries
that write tables use a new warehouse under the shared checkpoint directory. The ``*_sql``
modules provide independent reference implementations in DuckDB SQL for the tests.
"""
