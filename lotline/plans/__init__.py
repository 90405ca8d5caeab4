"""Declarative job definitions: inputs, quality checks, SQL or function steps, and outputs."""
