"""Preparing text and vectors for training language models.

Each module holds one operator on DataFrames; `jobs` applies them to the tables of a folder.
"""
