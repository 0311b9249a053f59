"""Operators that prepare text for language-model training, as jobs over DataFrames."""
