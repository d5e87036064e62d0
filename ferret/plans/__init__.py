"""Jobs: each reads the raw tables of a folder and runs one task end to end.

Every job function takes ``(spark, tables_dir, **parameters)`` and returns a
DataFrame; side outputs (reports, quarantined rows, persisted indexes) go below
the session's work root (see :mod:`ferret.context`).
"""
