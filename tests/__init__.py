"""Tests for the slopewise library."""
