"""Conversations rebuilt from messages that quote each other.

Mail and forum archives often lack reply headers, but replies quote what they
answer: lines marked ``>``, once more for every earlier quotation.  The marks
are parsed into paragraphs of equal depth.  Each paragraph is hashed after
normalising case, blanks and line breaks, so a re-wrapped quotation still
matches, once together with what it quotes in turn and once alone.  One sorted
pass over all hashes finds the last message before the reply that wrote the same.
The shallowest quotation found names the message that was answered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxframe.llm.numbering import positions_within
from wxframe.session import materialize

# One or more ">" with blanks between them, and one blank before the text.
_MARKS = r"^(?:[ \t]*>)+[ \t]?"
# A line with one or two marks.
_QUOTED_LINE = r"(?m)^[ \t]*>(?:[ \t]*>)?[ \t]*(?:[^>\s]|$)"
# "On Monday Ann wrote:" and the like, above a quotation.
_ATTRIBUTION = r"(?i)^.{0,200}\b(?:wrote|schrieb|écrit|escribió)\s*:\s*$"
_LINE = "struct<depth:int,text:string>"


def parse_quotations(text: Column) -> Column:
    """The paragraphs of a message in order, as an array of (depth, text).

    A paragraph ends at a blank line and where the depth of quotation changes;
    depth 0 is what the author wrote.  Attribution lines are left out if a quotation
    follows, at most one blank line below.  Where no line has fewer than three marks,
    they are no quotation but the author's, such as the prompt of a program.
    """

    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 0)
        depth = F.length(F.regexp_replace(marks, "[^>]", ""))
        return F.struct(depth.alias("depth"), F.substring(line, F.length(marks) + 1, F.length(line)).alias("text"))

    def written(line: Column, before: Column) -> Column:
        marked = F.concat_ws(":", line["depth"], line["text"])
        return F.when(F.trim(line["text"]) == "", "\0").when(line["depth"] != before["depth"], F.concat(F.lit("\0"), marked)).otherwise(marked)

    def without_attributions(lines: Column) -> Column:
        def kept(line: Column, at: Column) -> Column:
            below, next_below = F.get(lines, at + 1), F.get(lines, at + 2)
            quoted = (below["depth"] > 0) | ((F.trim(below["text"]) == "") & (next_below["depth"] > 0))
            return ~((line["depth"] == 0) & F.coalesce(quoted, F.lit(False)) & line["text"].rlike(_ATTRIBUTION))

        return F.filter(lines, kept)

    # zero characters mark the breaks, so none may be in the text itself
    lines = F.split(F.translate(text, "\0", ""), r"\r?\n", -1)
    own = F.transform(lines, lambda line: F.struct(F.lit(0).alias("depth"), line.alias("text")))
    # an array of one, so that the lines are parsed once for all comparisons
    quoting = F.transform(F.array(F.transform(lines, parsed)), without_attributions)[0]
    lines = F.when(text.rlike(_QUOTED_LINE), quoting).otherwise(own)
    shifted = F.slice(F.concat(F.array(F.lit(None).cast(_LINE)), lines), 1, F.size(lines))
    paragraphs = F.split(F.array_join(F.zip_with(lines, shifted, written), "\n"), "\n?\0\n?")
    return F.transform(
        F.filter(paragraphs, lambda p: F.trim(p) != ""),
        lambda p: F.struct(F.substring_index(p, ":", 1).cast("int").alias("depth"), F.regexp_replace(p, r"(?m)^[0-9]+:", "").alias("text")),
    )


def _normal_hash(paragraph: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(paragraph), r"\s+", " ")))


def _passages(paragraphs: Column) -> Column:
    """Of every paragraph (depth, chars, keys): its hash with that of all paragraphs one level deeper, and its hash alone."""
    hashed = F.transform(paragraphs, lambda p: F.struct(p["depth"].alias("depth"), F.length(p["text"]).alias("chars"), _normal_hash(p["text"]).alias("hash")))

    def with_keys(hashed: Column) -> Column:
        depths = F.array_distinct(F.transform(hashed, lambda p: p["depth"]))
        levels = F.transform(depths, lambda d: F.xxhash64(F.transform(F.filter(hashed, lambda p: p["depth"] == d), lambda p: p["hash"])))

        def keyed(levels: Column) -> Column:
            return F.transform(
                hashed,
                lambda p: F.struct(
                    p["depth"].alias("depth"),
                    p["chars"].alias("chars"),
                    F.array(F.xxhash64(p["hash"], F.coalesce(levels[p["depth"] + 1], F.lit(0))), p["hash"]).alias("keys"),
                ),
            )

        # an array of one, so that the levels are hashed once for all paragraphs
        return F.transform(F.array(F.map_from_arrays(depths, levels)), keyed)[0]

    return F.transform(F.array(hashed), with_keys)[0]


def _last_original(passages: DataFrame) -> DataFrame:
    """``passages`` with ``original``, the last earlier message (sent, message_id) of the archive that wrote the same key.

    The rows are dealt out by ranges of key and time, so a passage that very many
    messages write or quote is spread over several tasks.  What a range begins
    with is looked up in the ranges before it that end with the same key.
    """
    spark = passages.sparkSession
    key, time = ["archive", "way", "key"], ["sent", "message_id"]
    ranged = passages.repartitionByRange(*key, *time).withColumn("range", F.spark_partition_id())
    ranged = materialize(ranged, spark, "passages")
    written = F.when(F.col("depth") == 0, F.struct(*time))
    # a key in several ranges is the last one of all but the last of them
    split = ranged.groupBy("range").agg(F.max(F.struct(*key)).alias("last")).select("last.*").distinct()
    ends = ranged.join(F.broadcast(split), key).groupBy(*key, "range").agg(F.max(written).alias("end"))
    before = F.max("end").over(Window.partitionBy(*key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    carried = materialize(ends.select(*key, "range", before.alias("carried")).where("carried is not null"), spark, "passage-ranges")
    # a message's quotations come before its own paragraphs, so it never answers itself
    so_far = Window.partitionBy("range", *key).orderBy(*time, F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = ranged.withColumn("original", F.last(written, ignorenulls=True).over(so_far)).where("depth > 0")
    # one row for each end of a range
    return found.join(F.broadcast(carried), [*key, "range"], "left").withColumn("original", F.coalesce("original", "carried")).drop("range", "carried")


def link_replies(messages: DataFrame) -> DataFrame:
    """The message that each reply answers: rows (message_id, parent_id).

    ``messages`` holds archive, message_id, sent and paragraphs.  A quotation's
    original is the last message of the archive before the reply that wrote the
    passage.  Of a reply's quotations the least deep that have an original count,
    first those whose original also quotes the same as the reply does one level
    deeper, and of their originals the one that most of the quoted text comes from.
    """
    passages = messages.where("archive is not null").select("archive", "message_id", "sent", F.inline(_passages(F.col("paragraphs"))))
    passages = passages.select("archive", "message_id", "sent", "depth", "chars", F.posexplode("keys").alias("way", "key"))
    return (
        _last_original(passages)
        .where("original is not null")
        .groupBy("message_id", "depth", "way", "original")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("message_id")
        .agg(F.max_by("original.message_id", F.struct(-F.col("depth"), -F.col("way"), "chars", "original")).alias("parent_id"))
    )


def _roots(links: DataFrame) -> DataFrame:
    """The first message above each reply, and how many replies lie between: rows (message_id, root, depth)."""
    spark = links.sparkSession
    ways = materialize(links.select("message_id", F.col("parent_id").alias("root"), F.lit(1).alias("depth"), F.lit(True).alias("open")), spark, "replies")
    while not ways.where("open").isEmpty():  # every round doubles the steps of those that have not arrived
        above = ways.select(F.col("message_id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        moved = ways.where("open").join(above, "root", "left")
        moved = moved.select(
            "message_id", F.coalesce("higher", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("open")
        )
        ways = materialize(ways.where("not open").union(moved), spark, "replies")
    return ways.drop("open")


def conversations_from_quotations(messages: DataFrame) -> DataFrame:
    """Messages as turns of the conversations they belong to, without their quotations.

    ``messages`` has archive (a list or mailbox; only its own messages are linked),
    message_id (unique), sent (any sortable time), role and text.  Returns one row
    per message: conversation_id (the id of its first message), turn (0, 1, ...; a
    reply comes after what it answers), message_id, parent_id, depth, role and
    text, the author's own paragraphs with blank lines between them.  A message
    that quotes nothing known starts a conversation.  A null text is empty, and
    messages without message_id are left out, as nothing can refer to them.
    """
    spark = messages.sparkSession
    parsed = messages.where("message_id is not null").select("archive", "message_id", "sent", "role", parse_quotations(F.coalesce("text", F.lit(""))).alias("paragraphs"))
    parsed = materialize(parsed, spark, "parsed-messages")
    links = materialize(link_replies(parsed.select("archive", "message_id", "sent", "paragraphs")), spark, "reply-links")
    own = F.transform(F.filter("paragraphs", lambda p: p["depth"] == 0), lambda p: p["text"])
    turns = parsed.select("message_id", "sent", "role", F.array_join(own, "\n\n").alias("text"))
    turns = turns.join(_roots(links), "message_id", "left").join(links, "message_id", "left")
    turns = turns.select(F.coalesce("root", "message_id").alias("conversation_id"), "message_id", "parent_id", F.coalesce("depth", F.lit(0)).alias("depth"), "sent", "role", "text")
    turns = positions_within(turns, "conversation_id", ["sent", "message_id"], "turn")
    return turns.select("conversation_id", "turn", "message_id", "parent_id", "depth", "role", "text")
