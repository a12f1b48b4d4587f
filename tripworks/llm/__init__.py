"""Preparing text for language-model training: tokens, filters, scores and joins."""
