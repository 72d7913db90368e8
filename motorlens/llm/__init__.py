"""Preparing text corpora for training language models.

Each module holds one operator on plain DataFrames; ``queries`` applies them
to a folder of tables. Texts are read whole, a NULL text counts as empty, and
further columns of an input are ignored whatever their names.
"""
