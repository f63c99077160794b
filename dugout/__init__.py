"""Spark jobs that turn raw fantasy baseball downloads into model-ready tables."""

__version__ = "0.1.0"
