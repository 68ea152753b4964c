"""Operators that turn a document collection into training data for language models.

``jobs`` holds the ready-made jobs over a folder of tables; every other module is one
operator with its own general interface.
"""
