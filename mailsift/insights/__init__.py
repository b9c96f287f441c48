"""Reports on the corpus, the vocabulary and the classified mail."""
