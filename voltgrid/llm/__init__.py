"""Text corpus operators: cleaning, deduplication, scoring and packing of training documents."""
