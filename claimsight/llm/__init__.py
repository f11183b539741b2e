"""Operators that turn web documents and conversations into language-model training data.

Each module holds one operator over ordinary DataFrames; ``jobs`` applies them to a folder
of tables. Nothing else in the library depends on this subpackage.
"""
