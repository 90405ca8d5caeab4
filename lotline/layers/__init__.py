"""Medallion layers for listing data: raw CSV, cleaned daily silver partitions, and the gold star schema."""
