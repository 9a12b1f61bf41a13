"""Operators for preparing a text corpus for language model training.

Unless documented otherwise, an operator takes a DataFrame with a ``text`` column and returns all of its rows,
including duplicates, with additional columns. New columns overwrite input columns of the same name; all other columns
pass through unchanged, regardless of name. Empty input produces an empty DataFrame with the same output schema.
"""

from airshed.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
