"""wordmill: word-frequency analysis of mixed Chinese and Latin text on Apache Spark.

Text is folded, tokenized, segmented against a user lexicon by forward maximum
matching, filtered against cleaned stop lists and counted, all as lazy
DataFrame plans. See ``wordmill.plans`` for the ready-made jobs.
"""

__version__ = "0.1.0"
