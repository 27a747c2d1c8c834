"""Tests for the citygauge library."""
