"""Lotline: Spark pipelines that turn raw real-estate listings into a validated, analysis-ready warehouse."""

__version__ = "0.1.0"
