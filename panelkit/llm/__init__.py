"""Preparing text corpora for language-model training: cleaning, de-duplication, labelling and tokenisation.

Nothing else in the library imports this package.
"""
