"""Training-data operators: cleaning, deduplicating, scoring and tokenizing text corpora."""
