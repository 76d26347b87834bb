"""PySpark library for credit-risk features, labels, scorecards and scoring from transaction tables."""

__version__ = "0.1.0"
