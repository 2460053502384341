"""Preparing text corpora for language-model training.

One module per operator; ``jobs`` has the runnable queries over a delivery
folder. Every operator takes a DataFrame with ``doc_id`` and ``text`` and
ignores all other columns, whatever their names.
"""
