"""Training-data preparation: deduplication, tokenising, packing, sharding, search and filtering of text."""
