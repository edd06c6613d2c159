"""Training-data operators: cleaning, deduplicating, searching and packing text corpora."""
