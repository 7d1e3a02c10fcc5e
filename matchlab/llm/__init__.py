"""Corpus jobs for training data: duplicates, leaks, quality, licences, personal data, tokens."""
