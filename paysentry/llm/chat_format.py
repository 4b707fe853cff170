r"""Chat conversations as single training texts, with typed content parts.

Each turn of the result reads, on lines of their own,

    <|turn|>role
    <|text|>body
    <|end|>

The body joins the turn's parts in order: texts, and for images, audio and documents a
placeholder such as ``<|image|>`` on a line of its own.  In texts and roles a backslash is
doubled and ``<|`` becomes ``\<|``.  Every marker starts with a line break and ``<|``, which
escaped text cannot contain, so the turns can be read back whatever people have typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds of parts besides ``text``.
MEDIA = ("image", "audio", "document")
PARTS = "array<struct<kind:string,text:string,ref:string,tokens:bigint>>"
_TURN, _TEXT, _END = "\n<|turn|>", "\n<|text|>", "\n<|end|>"
_READ = r"(?s)\n<\|turn\|>(.*?)\n<\|text\|>(.*?)\n<\|end\|>"


def text_part(text: Column) -> Column:
    """A turn's content that is one text."""
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), none.cast("string").alias("ref"), none.cast("long").alias("tokens"))
    return F.array(part).cast(PARTS)


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("\\<|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: the ``formatted`` text, ``loss_spans`` (start and end, in
    characters) of what an assistant says, ``attachments`` (turn, place, kind, reference and
    expanded tokens of each placeholder, in order) and their ``attachment_tokens``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PARTS``).  Turns are
    ordered by ``turn``, equal ones by role and content; repeated rows are turns of their own.
    A null role, text or list of parts is empty; a part of an unknown kind counts as text.
    Rows without a ``conv_id`` form one conversation.
    """
    media = F.col("parts").isNotNull()
    marker = lambda part: F.when(part["kind"].isin(*MEDIA), F.concat(F.lit("\n<|"), part["kind"], F.lit("|>"))).otherwise(escape(part["text"]))
    body = F.coalesce(F.array_join(F.transform("parts", marker), ""), F.lit(""))
    head = F.concat(F.lit(_TURN), escape(F.col("role")), F.lit(_TEXT))
    attached = F.filter(
        F.transform("parts", lambda part, place: F.struct(place.alias("place"), part["kind"].alias("kind"), part["ref"].alias("ref"), part["tokens"].alias("tokens"))),
        lambda part: part["kind"].isin(*MEDIA),
    )
    rows = turns.select(
        "conv_id", "turn", "role", head.alias("head"), body.alias("body"), F.when(media, attached).otherwise(F.array()).alias("attached")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    size = F.length("head") + F.length("body") + F.lit(len(_END))
    placed = rows.withColumn("number", F.row_number().over(order)).withColumn(
        "start", F.sum(size.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(_END)
    )
    span = F.struct(F.col("start"), (F.col("start") + F.length("body")).alias("end"))
    turn = F.struct(
        "number",
        F.concat("head", "body", F.lit(_END)).alias("text"),
        F.when(F.col("role") == "assistant", span).alias("span"),
        F.transform("attached", lambda a: F.struct(F.col("number").alias("turn"), a["place"], a["kind"], a["ref"], a["tokens"])).alias("attached"),
    )
    chats = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    attachments = F.flatten("turns.attached")
    return chats.select(
        "conv_id",
        F.array_join("turns.text", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda sum_, a: sum_ + F.coalesce(a["tokens"], F.lit(0))).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as a list of ``role`` and ``text`` without escapes.
    Placeholders stay in the text as they are."""
    parts = F.arrays_zip(
        F.regexp_extract_all(formatted, F.lit(_READ), F.lit(1)).alias("role"), F.regexp_extract_all(formatted, F.lit(_READ), F.lit(2)).alias("text")
    )
    return F.transform(parts, lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def under_loss(formatted: Column, spans: Column) -> Column:
    """The text under a loss mask, without escapes: every span once, in order."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def chat_digest(chats: DataFrame) -> DataFrame:
    """Checksums of what can be read back from ``formatted``: all turns, and the text under
    ``loss_spans``."""
    turns = chats.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), under_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(every, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
