"""Incremental table replication on Spark.

Tideline replicates relational tables and paginated multi-tenant JSON APIs into warehouse tables
that store the current row, the full version history or the first-seen row for each key.
"""
