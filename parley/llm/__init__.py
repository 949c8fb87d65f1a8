"""Preparing text for language models: formatting, counting, cleaning, deduplicating and mixing."""
