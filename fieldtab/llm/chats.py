"""Formatting conversations as training texts, with attachments, a loss mask and a way back.

A turn's content is a list of typed parts: text, images, audio and documents. A visitor per kind turns each part into
text: texts are escaped, and attachments become placeholders, with what they refer to and the number of tokens that
their encoding will take recorded beside. Control strings of common chat templates are escaped inside texts by a
backslash after their first character, so no text can end its turn or open another, and every text can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"
# Control strings are a first character and one of these endings: <| of markers as above, <s>, </s>, [INST], [/INST].
CONTROL = r"([<\[])(\\*)(\||s>|/s>|INST\]|/INST\])"
ESCAPED = r"([<\[])\\(\\*)(\||s>|/s>|INST\]|/INST\])"

PART = "struct<kind string, text string, reference string, width int, height int, seconds double, pages int>"
IMAGE_PATCH = 28  # pixels along each side of the square that one token stands for
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024


def escape(text: Column) -> Column:
    """The text with a backslash more in each control string; ``unescape`` takes it away."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: str) -> str:
    return re.sub(ESCAPED, r"\1\2\3", text)


def _patches(size: Column) -> Column:
    return F.ceil(size / IMAGE_PATCH)


# Per kind of attachment: how many tokens it takes. Every kind has a placeholder of its name.
ATTACHMENTS: dict[str, Callable[[Column], Column]] = {
    "image": lambda part: _patches(part["width"]) * _patches(part["height"]),
    "audio": lambda part: F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND),
    "document": lambda part: part["pages"] * TOKENS_PER_PAGE,
}


def placeholder(kind: str) -> str:
    return f"<|{kind}|>"


def _visit(part: Column, learned: Column) -> Column:
    """What a part becomes: its ``body`` in the formatted text, and what it refers to if it is an attachment."""
    kind = part["kind"]
    body = F.when(kind == "text", escape(F.coalesce(part["text"], F.lit(""))))
    tokens = F.when(F.lit(False), F.lit(0).cast("long"))
    for name, count in ATTACHMENTS.items():
        body = body.when(kind == name, F.lit(placeholder(name)))
        tokens = tokens.when(kind == name, F.greatest(F.coalesce(count(part).cast("long"), F.lit(1)), F.lit(1)))
    return F.struct(body.alias("body"), kind.alias("kind"), part["reference"].alias("reference"),
                    tokens.alias("tokens"), (learned & (kind == "text")).alias("learned"))


def _known_parts(parts: Column) -> Column:
    """The parts of known kinds, with adjacent texts made one, so that no control string hides where they meet."""
    known = F.filter(F.coalesce(parts.cast(f"array<{PART}>"), F.array().cast(f"array<{PART}>")),
                     lambda part: part["kind"].isin("text", *ATTACHMENTS))

    def add(done: Column, part: Column) -> Column:
        last, text = F.try_element_at(done, F.lit(-1)), lambda part: F.coalesce(part["text"], F.lit(""))
        longer = last.withField("text", F.concat(text(last), text(part)))
        return F.when((last["kind"] == "text") & (part["kind"] == "text"),
                      F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(part)))

    return F.when(F.size(known) > 1, F.aggregate(known, F.array().cast(f"array<{PART}>"), add)).otherwise(known)


def text_parts(text: Column) -> Column:
    """The content of a turn that is nothing but a text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *(
        F.lit(None).cast(kind).alias(name) for name, kind in (("reference", "string"), ("width", "int"), ("height", "int"),
                                                              ("seconds", "double"), ("pages", "int")))))


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: its ``formatted`` text, the ``loss`` spans and the ``attachments``.

    ``parts`` is an array of ``PART``. ``loss`` lists ``start`` and ``end`` (code points, exclusive) of the texts of
    ``learned_role``, which are what a model should learn to write. ``attachments`` lists ``start`` of the
    placeholder, ``kind``, ``reference`` and ``tokens``, in order; one of unknown size takes one token.

    Turns are ordered by ``turn``, nulls first, then by role and content; repeated rows stay. A null role, text or
    content counts as empty, parts of unknown kinds are left out, and so are rows without a conversation id. Other
    columns are ignored. A formatted conversation is a single value, so it has to fit in memory.
    """
    text_of_role = F.coalesce(F.col(role), F.lit(""))
    opening = F.concat(F.lit(TURN), escape(text_of_role), F.lit(SAYS))
    visited = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), text_of_role.alias("role"), opening.alias("opening"),
        F.transform(_known_parts(F.col(parts)), lambda part: _visit(part, text_of_role == learned_role)).alias("pieces"))
    before = lambda i: F.aggregate(F.slice("pieces", F.lit(1), i), F.length("opening"), lambda n, piece: n + F.length(piece["body"]))
    segments = visited.select(
        "conv_id", "turn", "role", F.concat("opening", F.array_join("pieces.body", ""), F.lit(END)).alias("segment"),
        F.transform("pieces", lambda piece, i: F.struct(
            before(i).alias("start"), before(i + 1).alias("end"), piece["kind"].alias("kind"), piece["reference"].alias("reference"),
            piece["tokens"].alias("tokens"), piece["learned"].alias("learned"))).alias("marks"))

    upto = Window.partitionBy("conv_id").orderBy("turn", "role", "segment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chats = (segments.withColumn("after", F.sum(F.length("segment")).over(upto))
             .withColumn("place", F.row_number().over(upto))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
                 "place", (F.col("after") - F.length("segment")).alias("offset"), "segment", "marks"))).alias("turns")))
    marks = F.flatten(F.transform("turns", lambda t: F.transform(t["marks"], lambda m: m.withField("start", m["start"] + t["offset"])
                                                                 .withField("end", m["end"] + t["offset"]))))
    return chats.select("conv_id", F.array_join("turns.segment", "").alias("formatted"), marks.alias("marks")).select(
        "conv_id", "formatted",
        F.transform(F.filter("marks", lambda m: m["learned"]), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))).alias("loss"),
        F.transform(F.filter("marks", lambda m: m["tokens"].isNotNull()),
                    lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["reference"].alias("reference"), m["tokens"].alias("tokens"))
                    ).alias("attachments"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and content of each turn of a formatted conversation; attachments stay placeholders."""
    turns = (turn.removesuffix(END).split(SAYS, 1) for turn in formatted.split(TURN)[1:])
    return [(unescape(role), unescape(content)) for role, content in turns]


def learned_text(formatted: str, loss: list[tuple[int, int]]) -> str:
    """All text under the loss mask."""
    return "".join(unescape(formatted[start:end]) for start, end in loss)


def chat_summary(chats: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from their text and loss spans."""
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def read(formatted: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(formatted, starts, ends):
            turns, learned = read_turns(text), learned_text(text, list(zip(first, last)))
            rows.append((len(turns), sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
                         len(learned), sha256(learned.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    return (chats.withColumn("read", read("formatted", "loss.start", "loss.end"))
            .select("conv_id", "read.*", F.length("formatted").cast("long").alias("formatted_chars")))
