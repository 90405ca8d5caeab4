"""Domain-agnostic DataFrame operators.

Each operator returns exact results and keeps task sizes bounded under heavy key skew.
"""
