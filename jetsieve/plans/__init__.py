"""Ready-made jobs.

A job takes a session and ``data_dir``, the folder holding the input tables (see ``sources.tables``), and
returns its main result. Jobs that write take ``output_dir`` and add a new version to it (see
``sources.versions``); without one they write to scratch space (see ``core.scratch``).

Jobs named ``*_from_files`` take raw text or CSV files instead of tables. Each ``*_sql`` module states the results
of the module beside it in SQL, for the tests.
"""
