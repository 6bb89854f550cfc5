"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies them to whole tables.  Nothing else in the library
imports this package.
"""

from tickforge.session import ship_by_value

ship_by_value(__name__)
