"""Preparation of text corpora for language-model training: quality rules, near-duplicate and
repeated-passage removal, toxicity scores, licence scans, sharding, mixing, chat formatting and
tokenization. Every operator takes DataFrames and returns DataFrames; ``queries`` applies each
one to the tables of a data folder."""
