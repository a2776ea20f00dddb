"""Readers for input tables and archives, and writers for results."""
