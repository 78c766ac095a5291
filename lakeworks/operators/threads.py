"""Conversation threads of emails, from the ids that their headers name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.columns import col_of
from lakeworks.operators.graph import connected_components
from lakeworks.session import cut_lineage

THREAD_FIELDS = ("message-id", "in-reply-to", "references")


def header_block(raw: Column | str) -> Column:
    """The header lines of a raw message: what precedes its first empty line, with folded lines joined."""
    text = F.replace(F.decode(col_of(raw), "ISO-8859-1"), F.lit("\r\n"), F.lit("\n"))
    # A message that begins with an empty line has no headers.
    lines = F.substring_index(F.concat(F.lit("\n"), text), "\n\n", 1)
    return F.regexp_replace(lines, "\n[ \t]+", " ")


def thread_ids(raw: Column | str) -> Column:
    """The distinct ids ``<...>`` in a message's Message-ID, In-Reply-To and References fields, sorted."""
    fields = F.regexp_extract_all(header_block(raw), F.lit(rf"(?dim)^(?:{'|'.join(THREAD_FIELDS)})[ \t]*:([^\n]*)"), 1)
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.array_join(fields, " "), F.lit(r"<[^\s<>]+>"), 0)))


def group_threads(emails: DataFrame, key: str = "msg_id", raw: str = "raw") -> DataFrame:
    """(key, thread_id, message_count) per message; the thread's id is its smallest key.

    Messages that share an id belong together, directly or through others, also where the message that an id names is
    missing. A message without ids is a thread of its own. The graph links ids, not messages: each message adds one
    link fewer than it has ids, so an announcement with very many replies adds no pairs of replies.
    """
    found = cut_lineage(emails.select(F.col(key).alias("key"), thread_ids(raw).alias("ids"))
                        .select("key", "ids", F.get("ids", 0).alias("first")))
    links = found.select("first", F.explode(F.slice("ids", 2, F.greatest(F.size("ids") - 1, F.lit(0)))).alias("other"))
    roots = connected_components(links, "first", "other").withColumnRenamed("node", "first")
    placed = found.where("first IS NOT NULL").join(roots, "first", "left").select(
        "key", F.coalesce("root", "first").alias("root"))
    threads = placed.groupBy("root").agg(F.min("key").alias("thread_id"), F.count("*").alias("message_count"))
    alone = found.where("first IS NULL").select("key", F.col("key").alias("thread_id"), F.lit(1).cast("bigint").alias("message_count"))
    return (placed.join(threads, "root").select("key", "thread_id", "message_count").unionByName(alone)
            .withColumnRenamed("key", key))
