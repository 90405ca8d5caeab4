"""Operators that turn raw documents into a training corpus for language models.

Nothing else in the library depends on this package. Unless documented otherwise, an operator preserves all input
rows, including duplicates, and appends its result columns. Result columns overwrite input columns of the same name,
null text is treated as empty, and an empty input produces an empty output.
"""
