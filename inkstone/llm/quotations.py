"""Turn threads of messages that quote one another into conversations without quotes, in reply order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkstone.llm.storage import Workspace

#: Quote marks at the start of a line, like ``> > `` or ``>>``.
MARKS = r"^(?:[ \t]*>)+[ \t]?"
#: A line that names whom the quote under it is from.
ATTRIBUTION = r"(?i)\b(?:wrote|schrieb|a écrit|escribió)\b.{0,80}:\s*$"
#: Characters of a single quoted line that say enough to tell where it is from.
TELLING = 20

_MESSAGE = ("conv_id", "turn", "role", "message")


def _digest(text: Column) -> Column:
    """Digest of a passage in lower case with single spaces, so that wrapping and indenting do not count."""
    return F.sha2(F.lower(F.trim(F.regexp_replace(text, r"\s+", " "))), 256)


def message_lines(messages: DataFrame) -> DataFrame:
    """One row per line of each message: its quote level, its text without marks and the passage it belongs to.

    A passage is a run of lines of one level. Attribution lines above a quote are left out.
    """
    message = Window.partitionBy(*_MESSAGE).orderBy("line")
    return (
        messages.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("message", F.xxhash64("text"))
        .dropDuplicates(list(_MESSAGE))
        .select(*_MESSAGE, F.posexplode(F.split("text", "\r?\n")).alias("line", "raw"))
        .withColumn("level", F.length(F.regexp_replace(F.regexp_extract("raw", MARKS, 0), "[^>]", "")))
        .withColumn("body", F.regexp_replace("raw", MARKS, ""))
        .withColumn("next", F.lead("level").over(message))
        .withColumn("turned", (F.col("level") != F.lag("level", 1, -1).over(message)).cast("int"))
        .withColumn("passage", F.sum("turned").over(message))
        .where(~((F.col("level") == 0) & (F.coalesce("next", F.lit(0)) > 0) & F.col("body").rlike(ATTRIBUTION)))
        .select(*_MESSAGE, "line", "level", "passage", "body")
    )


def messages_and_quotes(messages: DataFrame) -> DataFrame:
    """One row per message: the ``text`` it says itself and the digests of each passage it quotes.

    The first digest of a passage is that of the whole, the others are those of its telling lines. The lines of a
    message stay in the task that its row was sent to, so the texts are shuffled once.
    """
    passages = (
        message_lines(messages).groupBy(*_MESSAGE, "passage", "level")
        .agg(F.array_sort(F.collect_list(F.struct("line", "body"))).alias("held"))
        .select(*_MESSAGE, "passage", "level", F.transform("held", lambda line: line["body"]).alias("bodies"))
        .withColumn("whole", F.array_join("bodies", "\n"))
    )
    telling = F.filter("bodies", lambda body: F.length(F.trim(body)) >= TELLING)
    digests = F.transform(F.concat(F.array("whole"), telling), _digest).alias("digests")
    own = F.collect_list(F.when(F.col("level") == 0, F.struct("passage", "whole")))
    quoted = F.collect_list(F.when((F.col("level") > 0) & (F.trim("whole") != ""), F.struct("passage", "level", digests)))
    return passages.groupBy(*_MESSAGE).agg(F.array_sort(own).alias("own"), quoted.alias("quoted")).select(
        *_MESSAGE, F.btrim(F.array_join(F.transform("own", lambda p: p["whole"]), "\n"), F.lit(" \t\r\n")).alias("text"),
        "quoted")


def reply_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, reply_to, quotes, linked`` of every message, in reply order.

    ``text`` is what the message itself says, without quotes. Each quoted passage, or failing that each telling
    line of it, is looked up by digest among what earlier messages of the conversation say themselves;
    ``reply_to`` is the turn where the least nested of them comes from, the first one if several said the same, and
    null where nothing is quoted or found. ``quotes`` and ``linked`` count quoted passages and those found. In
    reply order, messages stand by the turn they answer and then by their own, so each follows the one it answers.

    Rows equal in all columns used count once. Null texts are empty; messages with a null ``conv_id`` or ``turn``
    keep their row and are linked to nothing. Other columns are ignored; an empty table gives an empty result.
    """
    texts = Workspace(messages.sparkSession, "quotations").store(messages_and_quotes(messages))
    said = F.explode(F.array_distinct(F.transform(F.array_append(F.split("text", "\n"), F.col("text")), _digest)))
    first_said = texts.where("text <> ''").select("conv_id", "turn", said.alias("digest")).groupBy("conv_id", "digest").agg(
        F.min("turn").alias("source"))
    keys = texts.select(*_MESSAGE, F.explode("quoted").alias("quote")).select(
        *_MESSAGE, "quote.passage", "quote.level", F.posexplode("quote.digests").alias("part", "digest"))
    found = keys.join(first_said, ["conv_id", "digest"], "left").withColumn(
        "source", F.when(F.col("source") < F.col("turn"), F.col("source")))
    rank = F.when(F.col("source").isNotNull(), F.struct("level", (F.col("part") > 0).alias("partly"), "passage", "source"))
    replies = found.groupBy(*_MESSAGE).agg(
        F.min(rank)["source"].alias("reply_to"), F.countDistinct("passage").alias("quotes"),
        F.countDistinct(F.when(F.col("source").isNotNull(), F.col("passage"))).alias("linked"))
    same = [texts[c].eqNullSafe(F.col(f"of {c}")) for c in _MESSAGE]
    return (
        texts.join(replies.withColumnsRenamed({c: f"of {c}" for c in _MESSAGE}), same, "left")
        .select("conv_id", "turn", "role", "text", "reply_to",
                F.coalesce("quotes", F.lit(0)).alias("quotes"), F.coalesce("linked", F.lit(0)).alias("linked"))
        .orderBy("conv_id", F.col("reply_to").asc_nulls_first(), "turn", "role")
    )
