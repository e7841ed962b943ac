"""Operators that turn raw text and web pages into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise, every operator

- treats null text as an empty string and never truncates input text;
- returns one row per input row, preserving duplicate rows and null ids;
- returns an empty result with the usual output schema for empty input;
- ignores columns it does not reference. When they are passed through, output columns overwrite any of the same name.
"""
