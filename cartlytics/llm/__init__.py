"""Operators for preparing language-model training data.

Each module holds one operator as DataFrame functions; ``jobs`` applies them
to a folder of tables. Nothing else in the package imports this subpackage.
"""
