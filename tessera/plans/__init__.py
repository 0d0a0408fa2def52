"""Jobs: each reads the input tables from a folder, runs one plan and returns its result.

A job function takes ``(spark, folder, **parameters)``. Jobs with file outputs also take an
output folder; without one they write under a fresh folder in the session's work folder.
Module-level ``*_SQL`` constants state some results in plain SQL over the same tables, as tests.
"""
