"""Operators for preparing language-model training data.

Each module holds one operator that works on any DataFrame of documents (or
vectors); ``queries`` applies them to a folder of stored tables. Nothing else
in the library imports this package.
"""
