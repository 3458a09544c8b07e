"""Operators that prepare text corpora for language-model training, and the jobs that run them over the corpus tables."""
