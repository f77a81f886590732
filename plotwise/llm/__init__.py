"""Preparing text corpora for language-model training, on Spark.

Quality rules and a quality classifier, benchmark decontamination, near-duplicate
and repeated-passage removal, WARC archives, secret scans and tokenisation.  Each
module holds one operator over DataFrames; ``jobs`` applies them to stored tables.
"""
