"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; `queries` applies them to the
standard tables (`documents`, `embeddings`, `benchmark`) of a folder.
"""
