"""Models fitted on reviews. Model size scales with the vocabulary, not the corpus."""
