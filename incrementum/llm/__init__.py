"""Operators that prepare text for language-model training: de-duplication, filtering, scoring, tokenization."""
