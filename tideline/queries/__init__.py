"""Jobs and reports for one deployment, a pet-care business, ready to run on its exports.

Each function takes a SparkSession and the export directory (see :mod:`tideline.queries.dataset`)
and returns a DataFrame. Jobs that write tables use a new warehouse in the shared directory.

Each module has a ``*_sql`` counterpart with equivalent DuckDB queries, used as a reference in tests.
"""
