"""Operators that turn a document corpus into training data.

Each module holds one operator as functions over DataFrames; ``queries``
applies them to the tables of a folder.
"""
