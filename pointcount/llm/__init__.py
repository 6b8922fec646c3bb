"""Operators that prepare web text for training language models.

Each module holds one operator over DataFrames of documents, pages or vectors;
`queries` applies them to the tables of a data folder. Nothing else in the library
depends on this subpackage.
"""
