"""Text preparation for language-model training data.

Operators take and return DataFrames (or columns) and run on whole texts:
near-duplicate and repeated-passage removal, URL rules, chat formatting,
benchmark decontamination, quality rules, tokenisation, secret scans,
language identification and language-model scoring.  ``queries`` applies
each of them to its table with production parameters.
"""
