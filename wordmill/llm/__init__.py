"""Operators that prepare text for language-model training.

Each module holds one operator over DataFrames: personal data, URL filtering,
benchmark decontamination, vector and text near-duplicates, toxicity, chat
formatting, SentencePiece ids, token files and main-text extraction.
:mod:`wordmill.llm.jobs` applies them to a folder of tables.
"""
