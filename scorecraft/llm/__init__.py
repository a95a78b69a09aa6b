"""Operators for preparing text corpora: near copies, shared passages, personal data, tokens, toxicity and more."""
