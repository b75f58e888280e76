"""Preparing text corpora for language-model training: cleaning, de-duplication, scoring, encoding."""
