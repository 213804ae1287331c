"""Readers and writers: forum tables, dumped text files, result tables."""
