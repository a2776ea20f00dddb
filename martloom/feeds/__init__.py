"""Parsing, currency conversion, loading and validation for the purchase feeds and master data."""
