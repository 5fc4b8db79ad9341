"""Models trained on the corpus and the catalogue."""
