"""Operators that prepare a document corpus for training language models.

Each module holds one operator with a general interface, and a short job that
applies it to a folder of tables.
"""
