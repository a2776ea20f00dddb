"""Tests for the martloom library."""
