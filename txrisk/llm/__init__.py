"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this subpackage. Unless documented otherwise, each operator returns one row per
input row, passes other columns through, and overwrites any input column with the same name as an output column.
"""
