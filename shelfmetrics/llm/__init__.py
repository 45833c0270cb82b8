"""Preparation of text corpora for language models: cleaning, filtering, mixing, formatting."""
