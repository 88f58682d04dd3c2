"""Operators that prepare text corpora for language-model training, each one Spark job over a whole table."""
