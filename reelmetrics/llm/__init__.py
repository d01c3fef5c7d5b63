"""Preparing training text for language models: cleaning, deduplication, mixing, sharding, search and scoring."""
