"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions on DataFrames; ``queries`` applies them to
whole tables with production settings. Nothing else in the library imports this package.
"""
