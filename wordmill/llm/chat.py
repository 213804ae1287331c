"""Turn reply trees into conversations in a chat template.

Messages name the message they reply to. Self-joins follow the replies upwards, twice
as far each time, and list every path from a root to a leaf. The branches of a root are
ranked by score, and each chosen path becomes one conversation. Everything is plain
DataFrame operations; texts join in only after the paths are known.

The template marks turns as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>``
and a line feed. In roles and texts a backslash is put before each backslash and inside
each ``<|``, so that no text can look like a mark, and reading undoes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.session import new_run_folder
from wordmill.sources.tables import save_and_reload

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text in which no ``<|`` is left; null becomes empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def escape_role(role: Column) -> Column:
    """A role on one line: escaped like text, with ``\\n`` for line feeds."""
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    """The role that :func:`escape_role` was given."""
    return unescape(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"))


def reply_chain(turns: DataFrame, tree: str, turn: str, role: str, text: str) -> DataFrame:
    """Messages of conversations that are plain lists: each turn replies to the one before it.

    Turns are numbered by ``turn`` (null first), then role and text, so ties and repeated
    rows have a fixed order and all are kept.
    """
    order = Window.partitionBy(F.col(tree)).orderBy(F.col(turn), F.col(role), F.col(text))
    rows = turns.select(
        F.col(tree).alias("tree_id"),
        F.row_number().over(order).cast("long").alias("message_id"),
        F.col(role).alias("role"),
        F.col(text).alias("text"),
        F.lit(0.0).alias("score"),
    )
    return rows.withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))


def _paths(links: DataFrame, folder: str) -> DataFrame:
    """(tree_id, leaf_id, message_id, above): each leaf with all messages on its way up.

    ``links`` has (tree_id, message_id, parent_id). Round ``k`` knows every ancestor
    that is ``2**k`` messages up, and doubles the covered part of each path.
    """
    keys = ["tree_id", "message_id"]
    parents = links.select("tree_id", F.col("parent_id").alias("message_id")).where("message_id is not null")
    members = links.join(parents.distinct(), keys, "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("above")
    )
    up = links.where("parent_id is not null").select(*keys, "parent_id")
    # A parent that is missing makes its reply a root.
    up = up.join(links.select("tree_id", F.col("message_id").alias("parent_id")), ["tree_id", "parent_id"], "left_semi")
    step = 0
    while True:
        up = save_and_reload(up.select(*keys, "parent_id"), f"{folder}/up-{step}")
        if up.isEmpty():
            return members
        further = members.join(up, keys).select(
            "tree_id", "leaf_id", F.col("parent_id").alias("message_id"), (F.col("above") + 2**step).alias("above")
        )
        members = save_and_reload(members.unionByName(further), f"{folder}/paths-{step}")
        next_up = up.select("tree_id", F.col("message_id").alias("parent_id"), F.col("parent_id").alias("next_id"))
        up = up.join(next_up, ["tree_id", "parent_id"]).select(*keys, F.col("next_id").alias("parent_id"))
        step += 1


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: ``(tree_id, leaf_id, score, formatted, loss)``.

    ``messages`` has (tree_id, message_id, parent_id, role, text, score), and ids are
    unique within a tree. Of each root the ``branches`` paths with the highest mean
    score are chosen; ties go to the earlier leaf. A null score counts as 0.

    ``loss`` lists the (start, length) in code points of the assistant's texts in
    ``formatted``, the parts to train on. Null texts and roles are empty. A message
    replies only to one with a smaller id; other links, and links to missing messages,
    are ignored, which makes the message a root. Messages with a null tree id or
    message id belong to no conversation and are left out.
    """
    folder = new_run_folder(messages.sparkSession, "conversations")
    messages = save_and_reload(
        messages.where("tree_id is not null and message_id is not null"), f"{folder}/messages"
    )
    parent = F.when(F.col("parent_id") < F.col("message_id"), F.col("parent_id"))
    paths = _paths(messages.select("tree_id", "message_id", parent.alias("parent_id")), folder)

    full = paths.join(messages.select("tree_id", "message_id", "role", "text", "score"), ["tree_id", "message_id"])
    branch = full.groupBy("tree_id", "leaf_id").agg(
        F.max_by("message_id", "above").alias("root_id"), F.avg(F.coalesce("score", F.lit(0.0))).alias("score")
    )
    rank = F.row_number().over(Window.partitionBy("tree_id", "root_id").orderBy(F.desc("score"), "leaf_id"))
    branch = branch.withColumn("rank", rank).where(F.col("rank") <= branches).select("tree_id", "leaf_id", "score")

    header = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"))
    turns = full.drop("score").select(
        "*", header.alias("header"), escape(F.col("text")).alias("body")
    )
    size = F.length("header") + F.length("body") + len(END)
    so_far = F.sum(size).over(Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("above")))
    turn = F.struct(
        (so_far - F.length("body") - len(END)).cast("int").alias("start"),
        F.length("body").alias("length"),
        F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False)).alias("trained"),
        F.concat("header", "body", F.lit(END)).alias("piece"),
    )
    turns = turns.select("tree_id", "leaf_id", turn.alias("turn"))
    formatted = turns.groupBy("tree_id", "leaf_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return formatted.join(branch, ["tree_id", "leaf_id"]).select(
        "tree_id",
        "leaf_id",
        "score",
        F.array_join("turns.piece", "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"], t["length"])
        ).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substr(piece, F.length(role) + 2)
        return F.struct(
            unescape_role(F.substr(role, F.lit(len(START) + 1))).alias("role"), unescape(text).alias("text")
        )

    return F.transform(pieces, turn)


def read_trained_text(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, one after the other."""
    texts = F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"])))
    return F.array_join(texts, "")
