"""Operators for preparing text corpora for language-model training:
deduplication, search, tokenization, filtering, extraction and mixing.

Every operator takes and returns DataFrames. Extra columns of the input are
ignored unless a docstring says otherwise. NULL texts count as empty.
"""
