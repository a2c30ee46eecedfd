"""Tests for the tapeline library."""
