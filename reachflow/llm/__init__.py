"""Preparing text corpora for language-model training.

One module per operator; ``jobs`` runs them over stored tables.
"""
