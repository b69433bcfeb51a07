"""Operators that turn web pages and documents into training data for language models.

Every operator processes full texts of any length and, given empty input, returns an empty
DataFrame with its usual schema. Each operator's docstring describes how it handles nulls, ties,
duplicate rows and input columns whose names collide with its output columns. Nothing else in the
library imports this package.
"""
