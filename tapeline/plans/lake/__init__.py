"""Maintenance and audits of data lake files."""
