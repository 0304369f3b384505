"""Operators that clean, score and tokenise a text corpus for language-model training."""
