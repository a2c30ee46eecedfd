"""Analyses of message delivery and connection outages from producer logs."""
