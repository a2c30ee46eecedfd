"""Prepare text corpora for language models: filter, deduplicate, score, search and tokenize.

Operators never truncate texts. Those with an ``output`` parameter add or replace that column
and pass all other columns through, regardless of their names.
"""
