"""Word, bigram and phrase operators for a text corpus."""
