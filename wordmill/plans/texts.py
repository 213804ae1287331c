"""Count the words of any text column or folder of text files, with plain-text word lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions import strip_markup
from wordmill.operators.counts import count_words
from wordmill.operators.segment import match_entries
from wordmill.operators.tokens import drop_noise, tokenize
from wordmill.operators.wordlists import clean_words, dictionary
from wordmill.session import new_run_folder
from wordmill.sources.dumps import read_lines
from wordmill.sources.tables import save_and_reload


def load_stopwords(spark: SparkSession, path: str, lowercase: bool = True) -> DataFrame:
    """``(word, n_lines)`` of a word list kept as a text file, one entry per line.

    Entries are folded and trimmed, and blank ones dropped. Every character is plain
    text, so commas, quotes and ``#`` are ordinary entries. ``lowercase=False`` keeps their
    letter case, for matching that minds it.
    """
    return _cleaned(read_lines(spark, path), lowercase)


def _cleaned(lines: DataFrame, lowercase: bool = True) -> DataFrame:
    return clean_words(lines, "line", lowercase=lowercase).groupBy("word").agg(F.count("*").alias("n_lines"))


def word_frequencies(
    df: DataFrame,
    text_col: str,
    stopwords: DataFrame | None = None,
    lexicon: DataFrame | None = None,
    keys: Sequence[str] = (),
    markup: bool = False,
    denoise: bool = False,
    lowercase: bool = True,
) -> DataFrame:
    """``(keys..., word, n)``: how often each word occurs in a text column.

    ``stopwords`` and ``lexicon`` have a column ``word``. With a lexicon, Chinese runs are
    cut against both lists; without one they count whole. ``markup`` removes tags, URLs
    and entities first, and ``denoise`` drops short and letterless words at the end. ``lowercase=False`` counts
    ``US`` and ``us`` apart; load the word lists the same way then.
    """
    if markup:
        df = df.withColumn(text_col, strip_markup(text_col))
    tokens = tokenize(df, text_col, keys=list(keys), lowercase=lowercase).drop("pos")
    entries = None
    if lexicon is not None:
        lists = [lexicon] if stopwords is None else [lexicon, stopwords]
        entries = match_entries(dictionary(*lists))
    counts = count_words(tokens, tuple(keys), entries=entries, stop=stopwords)
    return drop_noise(counts) if denoise else counts


def count_words_in_text_folder(
    spark: SparkSession, folder: str, stop_list: str, word_list: str, out: str | None = None
) -> DataFrame:
    """``(word, n)`` over all text files of a folder, written as a table and read back.

    ``stop_list`` and ``word_list`` are paths of two files in the folder that hold the stop
    words and the dictionary, one entry per line. They are not counted themselves.
    """
    out = out or new_run_folder(spark, "text-folder")
    lines = read_lines(spark, folder)
    stop, lexicon = (
        save_and_reload(_cleaned(lines.where(F.col("path") == name)), f"{out}/{table}")
        for name, table in ((stop_list, "stop_list"), (word_list, "word_list"))
    )
    texts = lines.where(~F.col("path").isin(stop_list, word_list))
    return save_and_reload(word_frequencies(texts, "line", stop, lexicon), f"{out}/word_counts")
