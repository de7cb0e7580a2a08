"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

The rest of the library never imports this package.
"""
