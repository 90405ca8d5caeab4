"""Readers for configurable inputs, raw CSV records and JSON data quality logs."""
