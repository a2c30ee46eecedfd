"""Batch pipelines, one package per domain.

Each package's modules define DataFrame transformations. Its ``jobs`` module runs them against a
data directory, and its ``sql`` folder holds equivalent SQL reference queries for the tests.
"""
