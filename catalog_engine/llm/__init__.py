"""Preparing text corpora for language models: filters, search, tokenizers and models over documents."""
