"""Readers for relational databases and paginated multi-tenant JSON APIs."""
