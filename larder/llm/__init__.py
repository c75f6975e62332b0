"""Training-data operators: clean, deduplicate, tokenise and pack text corpora."""
