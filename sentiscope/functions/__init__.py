"""Column expressions shared by the jobs: text handling, the lexicon and the score."""
