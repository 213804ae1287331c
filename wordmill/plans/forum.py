"""The forum word-count jobs.

Each public function takes a ``SparkSession`` and the folder holding the forum
tables (``posts``, ``post_edits``, ``boards``, ``stop_entries``, ``lexicon``
... as ``<name>.parquet``) and returns a DataFrame. Jobs that publish a table
write it below a fresh run folder in the session's checkpoint directory and
return the table as read back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions import fold
from wordmill.operators.counts import count_words, top_words, top_words_by
from wordmill.operators.posts import current_posts
from wordmill.operators.segment import can_ship, cut_texts, match_entries, segment
from wordmill.operators.tokens import drop_noise, fields, post_tokens
from wordmill.operators.wordlists import clean_lexicon, dictionary, stop_set
from wordmill.operators.joins import anti_join_words
from wordmill.session import new_run_folder
from wordmill.sources.tables import FORMATS, read_counts, read_table, save_and_reload, write_counts


class Forum:
    """Shared inputs of the forum jobs, each built once per job run.

    ``stop`` and ``lexicon`` are written as tables on first use and read back,
    so their (small) size is known from file metadata before they are
    broadcast, and every later stage reads them from storage. A caller that has
    prepared them before can pass them in instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: str,
        out: str | None = None,
        stop: DataFrame | None = None,
        lexicon: DataFrame | None = None,
    ):
        self.spark = spark
        self.tables = tables
        self.out = out or new_run_folder(spark, "forum")
        if stop is not None:
            self.stop = stop
        if lexicon is not None:
            self.lexicon = lexicon

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        return save_and_reload(df, f"{self.out}/{name}")

    @cached_property
    def stop(self) -> DataFrame:
        """The effective stop set, ``(word)``."""
        return self.save(stop_set(self.table("stop_entries")), "stop_set")

    @cached_property
    def lexicon(self) -> DataFrame:
        """The clean lexicon, ``(word, n_chars, first_added)``."""
        return self.save(clean_lexicon(self.table("lexicon")), "lexicon")

    @cached_property
    def entries(self) -> DataFrame:
        """Dictionary entries that can cut a Han word (lexicon plus stop set)."""
        return match_entries(dictionary(self.lexicon, self.stop))

    def current(self) -> DataFrame:
        """The latest crawl of every post."""
        return current_posts(self.table("posts"))

    def tokens(self, keys: tuple[str, ...] = ("post_id",), posts: DataFrame | None = None) -> DataFrame:
        """``(keys..., field, pos, word)`` of current posts."""
        return post_tokens(self.current() if posts is None else posts, keys)

    def pieces(self, keys: tuple[str, ...] = ("post_id",), posts: DataFrame | None = None) -> DataFrame:
        """``(keys..., field, pos, sub, word)``: segmented words, stop words included."""
        return segment(self.tokens(keys, posts), self.entries)

    def counted(self, keys: tuple[str, ...] = ("post_id",), posts: DataFrame | None = None) -> DataFrame:
        """Segmented pieces minus stop words, one row per occurrence."""
        return anti_join_words(self.pieces(keys, posts), self.stop)

    def texts(self, keys: tuple[str, ...] = ("post_id",), posts: DataFrame | None = None) -> DataFrame:
        """``(keys..., field, words)``: the counted words of each title and body in order.

        ``keys`` tell posts apart. Texts without counted words may be left out.
        """
        if can_ship(self.entries, self.stop):
            return cut_texts(fields(self.current() if posts is None else posts, keys), self.entries, self.stop)
        placed = F.sort_array(F.collect_list(F.struct("pos", "sub", "word")))
        grouped = self.counted(keys, posts).groupBy(*keys, "field").agg(placed.alias("placed"))
        return grouped.select(*keys, "field", F.col("placed.word").alias("words"))

    def counts(self, keys: tuple[str, ...] = (), posts: DataFrame | None = None) -> DataFrame:
        """``(keys..., word, n)`` of counted words of current posts (or ``posts``)."""
        source = self.current() if posts is None else posts
        tokens = post_tokens(source, keys).drop("field", "pos")
        return count_words(tokens, keys, entries=self.entries, stop=self.stop)


# ---------------------------------------------------------------- preparation


def normalize_post_text(spark: SparkSession, tables: str) -> DataFrame:
    """Folded title and body of every crawled post row, repeats included."""
    posts = read_table(spark, tables, "posts")
    return posts.select(
        "post_id",
        "crawled_at",
        fold("title").alias("title_norm"),
        fold("body").alias("body_norm"),
    )


def dedupe_crawled_posts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The clean posts table: the latest crawl of each post, written and read back."""
    forum = Forum(spark, tables, out)
    return forum.save(forum.current(), "posts")


def tokenize_posts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The tokens table: ``(post_id, field, pos, word)`` of current posts."""
    forum = Forum(spark, tables, out)
    return forum.save(forum.tokens(), "tokens")


def prepare_stop_list(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The effective stop set of all stop lists minus allowed words, as a table."""
    return Forum(spark, tables, out).stop


def clean_lexicon_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The clean, distinct lexicon used for segmentation, as a table."""
    return Forum(spark, tables, out).lexicon


def segment_han_runs(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The segmented tokens table ``(post_id, field, pos, sub, word)``."""
    forum = Forum(spark, tables, out)
    return forum.save(forum.pieces(), "pieces")


def drop_noise_tokens(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Segmented pieces of at least two characters that hold a letter."""
    return drop_noise(Forum(spark, tables, out).pieces())


# ---------------------------------------------------------------- counting


def count_words_in_posts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The forum job: ``(word, n)`` over all current posts, written as a table."""
    forum = Forum(spark, tables, out)
    return forum.save(forum.counts(), "word_counts")


def count_words_per_board(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(board_id, word, n)`` of current posts, written as a table."""
    forum = Forum(spark, tables, out)
    return forum.save(forum.counts(("board_id",)), "board_word_counts")


def word_count_by_city(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(city, word, n)``: counts of each board's city, to compare vocabularies across cities.

    Boards without a city, and boards missing from ``boards``, form one group with a null city.
    """
    forum = Forum(spark, tables, out)
    cities = forum.table("boards").select("board_id", "city")
    per_board = forum.counts(("board_id",)).join(cities, "board_id", "left")
    return per_board.groupBy("city", "word").agg(F.sum("n").alias("n"))


def top_words_per_board(spark: SparkSession, tables: str, out: str | None = None, k: int = 20) -> DataFrame:
    """``(board_id, rank, word, n)``: the ``k`` most frequent counted words of each board."""
    return top_words_by(Forum(spark, tables, out).counts(("board_id",)), ["board_id"], k)


def top_words_overall(spark: SparkSession, tables: str, out: str | None = None, k: int = 20) -> DataFrame:
    """``(rank, word, n)``: the ``k`` most frequent counted words overall."""
    return top_words(Forum(spark, tables, out).counts(), k)


def word_frequencies_per_post(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(post_id, word, n)``: counted words of each current post, written as a table."""
    forum = Forum(spark, tables, out)
    return forum.save(forum.counts(("post_id",)), "post_word_counts")


def write_and_reload_counts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(format, word, n)``: the forum counts written as Parquet, CSV and JSON and read back.

    Each format goes to a new folder (an existing folder is never
    overwritten) and is read back with the schema ``word STRING, n BIGINT``.
    """
    forum = Forum(spark, tables, out)
    counts = forum.save(forum.counts(), "word_counts")
    parts = []
    for fmt in FORMATS:
        path = f"{forum.out}/export-{fmt}"
        write_counts(counts, path, fmt, mode="error")
        back = read_counts(spark, path, "word string, n bigint", fmt)
        parts.append(back.select(F.lit(fmt).alias("format"), "word", "n"))
    out_df = parts[0]
    for part in parts[1:]:
        out_df = out_df.unionByName(part)
    return out_df
