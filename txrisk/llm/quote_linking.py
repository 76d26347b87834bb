"""Reconstruct reply trees in e-mail and forum threads from quoted text.

Uses only DataFrame operations, with no Python UDFs. The data may be heavily skewed by thread, passage or parent
message, so windows run over bounded blocks of messages and trees are ordered by list ranking.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from txrisk.llm.frames import unpack_columns, pack_columns, with_row_numbers
from txrisk.llm.runtime import multi_step
from txrisk.operators.joins import lookup_join
from txrisk.sources.storage import materialise

# Minimum number of matching alphanumeric characters for a link, unless the entire quote is shorter.
MIN_MATCHED_CHARS = 20

MESSAGES_PER_BLOCK = 4096

# Matches a quoted line or the attribution ("On Monday, Kim wrote:") that precedes one.
_QUOTED_LINE_PATTERN = r"(?md)^(?:[ \t]*+>[^\n]*+|[^\n]{0,200}(?:wrote|writes|said):[ \t\r]*+(?=\n\s{0,8}>))\n?"


def link_replies(
    messages: DataFrame, messages_per_block: int = MESSAGES_PER_BLOCK
) -> DataFrame:
    """Link (``conv_id``, ``turn``, ``text``) rows into conversations and strip quoted lines from ``text``.

    A line's quote level is its number of leading ``>``. Quoted sentences and lines are normalised to lower-case
    alphanumerics, hashed, and matched to the latest earlier message in the thread that contains them unquoted. The
    parent is the best match at the lowest matching level, so a reply to a missing message links to its grandparent.

    Adds ``message_no`` (unique, ordered by thread and turn), ``parent_no``, ``parent_turn``, ``quote_level`` (of
    the link), ``root_no`` (the conversation's first message), ``depth``, and ``position``, the zero-based index in
    reply order: a pre-order traversal that visits the oldest reply first.

    A message with no matching quote starts a new conversation. Null text stays null, a null ``conv_id`` is treated
    as a regular thread, and null turns sort first. Ties on turn are broken by a hash of the text, and rows that are
    equal in all three columns are treated as one message.
    """
    key = struct("conv_id", "turn", xxhash64("text").alias("digest")).alias("key")
    positions = _compute_thread_positions(
        messages.select(key, "text"), messages_per_block
    )
    packed = pack_columns(messages, key).withColumn(
        "_row", col("_row").withField("text", _strip_quoted_lines("_row.text"))
    )
    joined = lookup_join(
        packed, positions.drop("row_count"), ["key"], key_counts=positions
    )
    return unpack_columns(
        joined,
        "message_no",
        "parent_no",
        "parent_turn",
        "quote_level",
        "root_no",
        "depth",
        "position",
    )


def build_transcripts(linked: DataFrame, max_messages: int = 1000) -> DataFrame:
    """Aggregate linked messages into one row per conversation, with ``messages`` in reply order.

    Requires a ``role`` column. Conversations longer than ``max_messages`` are split into rows numbered by ``part``.
    Repeated messages are deduplicated, keeping the role that sorts first.
    """
    keys = ["conv_id", "root_no", expr(f"position DIV {max_messages} AS part")]
    deduped = linked.groupBy(*keys, "position", "depth", "text").agg(
        F.min("role").alias("role")
    )
    sorted_messages = sort_array(
        collect_list(struct("position", "depth", "role", "text"))
    )
    return deduped.groupBy("conv_id", "root_no", "part").agg(
        sorted_messages.alias("messages")
    )


def _strip_quoted_lines(text_col: str) -> Column:
    unquoted = regexp_replace(
        regexp_replace(text_col, _QUOTED_LINE_PATTERN, ""),
        r"(\r?\n\r?\n)[\r\n]++",
        "$1",
    )
    return when(
        col(text_col).rlike(r"(?md)^[ \t]*+>"), btrim(unquoted, lit("\r\n"))
    ).otherwise(col(text_col))


def _parse_lines(text_col: str) -> Column:
    """Parse each line into its quote ``level`` and its lower-cased ``body`` without quote markers."""

    def parse_line(line: Column) -> Column:
        markers = translate(regexp_extract(line, r"^[ \t>]*+", 0), " \t", "")
        return struct(
            length(markers).alias("level"), btrim(line, lit(" \t\r>")).alias("body")
        )

    return transform(split(lower(text_col), "\n"), parse_line)


def _passages_by_level(lines: Column) -> Column:
    """Return the ``hash`` and ``size`` of the distinct normalised sentences and lines at each quote ``level``.

    Sentences still match after text is rewrapped, and lines match when a quote ends mid-sentence.
    """

    def extract_passages(level: Column) -> Column:
        bodies = transform(
            lines, lambda line: when(line.level == level, line.body).otherwise("")
        )
        segments = concat(split(array_join(bodies, "\n"), r"[.!?]\s|\n\n"), bodies)
        normalised = transform(
            segments, lambda segment: regexp_replace(segment, r"[^\p{L}\p{N}]++", "")
        )
        passages = transform(
            array_remove(array_distinct(normalised), ""),
            lambda passage: struct(
                xxhash64(passage).alias("hash"), length(passage).alias("size")
            ),
        )
        return struct(level.alias("level"), passages.alias("passages"))

    return transform(array_distinct(lines.level), extract_passages)


@multi_step
def _compute_thread_positions(messages: DataFrame, block_size: int) -> DataFrame:
    """Compute the parent, root, depth and position of each distinct message in its conversation."""
    parsed = messages.select("key", _parse_lines("text").alias("lines"))
    hashed = parsed.select("key", _passages_by_level(col("lines")).alias("levels"))
    distinct = hashed.groupBy("key").agg(
        any_value("levels").alias("levels"), count("*").alias("row_count")
    )
    numbered = with_row_numbers(materialise(distinct), ["key"]).withColumnRenamed(
        "row_no", "message_no"
    )

    links = materialise(_links(numbered, block_size))
    joined = numbered.join(links, "message_no", "left").join(
        _compute_reply_order(links, block_size), "message_no", "left"
    )
    return joined.select(
        *("key", "row_count", "message_no", "parent_no", "parent_turn", "quote_level"),
        coalesce("root_no", "message_no").alias("root_no"),
        *[coalesce(name, lit(0)).alias(name) for name in ("depth", "position")],
    )


def _as_of_join(df: DataFrame, keys: Sequence[str], block_size: int) -> DataFrame:
    """Add ``latest``, the maximum ``offer`` among rows with the same keys and a smaller message number.

    Each block is seeded with an extra row that carries forward the maximum ``offer`` from the preceding blocks.
    """
    blocked = df.withColumn("block", expr(f"message_no DIV {block_size}"))
    block_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_maxima = blocked.groupBy(*keys, "block").agg(F.max("offer").alias("offer"))
    seed_rows = block_maxima.withColumns(
        {"offer": F.max("offer").over(block_window), "message_no": lit(-1)}
    )

    row_window = (
        Window.partitionBy(*keys, "block")
        .orderBy("message_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seeded = blocked.unionByName(
        seed_rows.filter("offer IS NOT NULL"), allowMissingColumns=True
    )
    return seeded.withColumn("latest", F.max("offer").over(row_window)).filter(
        "message_no >= 0"
    )


def _links(numbered: DataFrame, block_size: int) -> DataFrame:
    """Return the parent link for each message that has one."""
    levels = numbered.select("key.conv_id", "key.turn", "message_no", inline("levels"))
    with_sizes = levels.withColumn(
        "quoted", aggregate("passages.size", lit(0), lambda acc, size: acc + size)
    )
    candidate_parent = when(col("level") == 0, struct("message_no", "turn")).alias(
        "offer"
    )
    min_chars = least("quoted", lit(MIN_MATCHED_CHARS)).alias("needed")
    passages = with_sizes.select(
        "conv_id",
        "message_no",
        "level",
        candidate_parent,
        min_chars,
        inline("passages"),
    )

    matches = _as_of_join(passages, ["conv_id", "hash"], block_size).filter(
        "level > 0 AND latest IS NOT NULL"
    )
    match_totals = matches.groupBy("message_no", "level", "needed", "latest").agg(
        F.sum("size").alias("matched")
    )
    rank_key = struct((-col("level")).alias("nearness"), "matched", "latest")
    best_matches = (
        match_totals.filter("matched >= needed")
        .groupBy("message_no")
        .agg(F.max(rank_key).alias("best"))
    )
    return best_matches.selectExpr(
        "message_no",
        "best.latest.message_no AS parent_no",
        "best.latest.turn AS parent_turn",
        "-best.nearness AS quote_level",
    )


def _compute_reply_order(links: DataFrame, block_size: int) -> DataFrame:
    """Compute ``root_no``, ``depth`` and ``position`` using prefix sums over an Euler tour of each reply tree.

    The tour enters message n at step 2n and exits at step 2n + 1. Each step points to its predecessor.
    """
    replies = links.select("message_no", "parent_no", col("message_no").alias("offer"))
    with_siblings = _as_of_join(replies, ["parent_no"], block_size).withColumnRenamed(
        "latest", "sibling_no"
    )
    last_replies = (
        links.groupBy("parent_no")
        .agg(F.max("message_no"))
        .toDF("message_no", "reply_no")
    )
    steps = with_siblings.join(last_replies, "message_no", "full").selectExpr("""stack(
            2,
            2 * message_no, coalesce(2 * sibling_no + 1, 2 * parent_no),
            IF(parent_no IS NULL, message_no, NULL), 1L, 1L,
            2 * message_no + 1, coalesce(2 * reply_no + 1, 2 * message_no),
            NULL, -1L, 0L
        ) AS (step, previous, root_no, depth, position)""")
    entry_steps = _rank_euler_tour(steps).filter("step % 2 = 0")
    return entry_steps.selectExpr(
        "step DIV 2 AS message_no",
        "root_no",
        "depth - 1 AS depth",
        "position - 1 AS position",
    )


def _rank_euler_tour(steps: DataFrame) -> DataFrame:
    """Run list ranking by pointer doubling (Wyllie, 1979). Predecessors are unique, so there are no hot join keys.

    A step is complete once its pointer reaches the start of the tour and no other step points to it, so short
    tours drop out of later iterations.
    """
    active, completed = materialise(steps), []
    while not active.filter("previous IS NOT NULL").isEmpty():
        pending = active.filter("previous IS NOT NULL").alias("own")
        predecessors = active.alias("earlier")
        joined = predecessors.join(
            pending, col("own.previous") == col("earlier.step"), "left"
        )
        stacked = joined.selectExpr("""stack(
                2,
                own.step, earlier.previous, earlier.root_no,
                own.depth + earlier.depth, own.position + earlier.position, TRUE,
                IF(earlier.previous IS NULL, earlier.step, NULL), NULL, earlier.root_no,
                earlier.depth, earlier.position, own.step IS NOT NULL
            ) AS (step, previous, root_no, depth, position, needed)""")
        updated = materialise(stacked.filter("step IS NOT NULL"))
        completed.append(updated.filter("NOT needed").drop("needed"))
        active = updated.filter("needed").drop("needed")
    return reduce(DataFrame.union, completed, active)
