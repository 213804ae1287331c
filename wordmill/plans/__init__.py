"""Ready-made jobs, each a function of ``(spark, tables, ...)`` returning a DataFrame.

- ``forum``: preparation (current posts, tokens, stop set, lexicon, segmentation) and word counts.
- ``analytics``: reports over counted words, word-list upkeep and TextRank keywords.
- ``documents`` / ``pages`` / ``dumps``: the same counting over other text sources.
- ``edits``: validation and merging of the post edit feed.
- ``sketches``: bounded-memory estimates and the review sample.
- ``models``: classifier, topic model and word vectors.
- ``incremental``: restartable merge of crawl batches into a stored count table.
- ``reference_sql``: DuckDB statements stating what the jobs return, used by the tests.
"""
