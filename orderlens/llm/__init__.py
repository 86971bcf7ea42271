"""Training-data operators: filtering, de-duplication, decontamination, tokenising and packing of text corpora."""
