"""Reconstruct chat conversations from quoted replies, using only DataFrame operations.

Mail archives and forum dumps often lack reply headers, but a reply quotes its parent. Quoted
passages are hashed and joined to their source messages. The reply links are then resolved to their
thread roots, and each reply chain becomes a conversation with the quotes removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    flatten,
    format_string,
    inline,
    least,
    length,
    lit,
    lower,
    ltrim,
    max_by,
    min_by,
    percentile_approx,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from curbside.llm.frames import materialize_lookup_table, deduplicate_by_id
from curbside.sources.workspace import materialize

TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"

# Messages are bucketed into this many id ranges to avoid skew from very common passages.
_NUM_ID_RANGES = 256

_QUOTE_MARK = r"(?md)(?:^|\G)[ \t]*+>[ \t]*+"
_ATTRIBUTION = r"(?md)^(>*+).*+(?<=wrote:|writes:)\n(?=(?:\1\n)?\1>)"
_QUOTED_BLOCK = r"(?md)(?:^>.*+\n*+)++"
_IGNORED_CHARS = r"(?md)(^>++)|[^\p{L}\p{N}\n]++"
_PASSAGE = r"(?md)^(>*+).++(?:\n\1(?!>).++)*+"


def link_replies(messages: DataFrame, min_match_chars: int = 40) -> DataFrame:
    """Link each message (`message_id`, `role`, `text`) to its parent. Ids must be in send order.

    A line's quote level is its number of leading `>`. Paragraphs and lines are matched on their
    lowercased letters and digits, so quotes may be rewrapped or trimmed to a few lines. Each quoted
    fragment is attributed to the latest earlier message that contains it unquoted. A message is a
    candidate parent if its fragments cover half of a quote level or `min_match_chars`. The
    candidate at the shallowest level is chosen, so a reply to a missing message attaches to its
    grandparent; ties go to the later message. A message that is the source of the first level and
    itself quotes the second takes precedence over all others.

    Returns `message_id`, `role`, the `text` without quotes and their attribution lines,
    `parent_id`, `thread_id` (the root), `turn` (the distance from it) and `conversation_id`. The
    first reply to a message continues its conversation, and every later reply starts a new one.

    A message with no matching quote, including a null or empty one, starts a thread. See the
    package docs for the handling of null or duplicate ids, empty tables and extra columns.
    """
    columns = col("message_id").cast("long"), *(
        col(c).cast("string") for c in ("role", "text")
    )
    messages = deduplicate_by_id(messages.select(*columns)).withColumn(
        "text", _normalize_text(col("text"))
    )
    parents = _select_parents(_join_quote_sources(messages), min_match_chars)
    links = materialize(
        messages.select("message_id").join(parents, "message_id", "left"), "links"
    )
    unquoted_text = btrim(regexp_replace("text", _QUOTED_BLOCK, ""), lit(" \t\n"))
    return messages.withColumn("text", unquoted_text).join(
        _with_roots(links), "message_id"
    )


def format_conversations(
    linked: DataFrame, turn_format: str = TURN_FORMAT, max_turns: int = 256
) -> DataFrame:
    """Group `link_replies` output by conversation into ordered `messages` and a formatted `chat`.

    Also returns `conversation_id`, `thread_id`, `first_turn`, `n_turns` and `replies_to` (the
    message it branches from). Every message appears in exactly one row: long conversations are
    split into a new row at each multiple of `max_turns`. Null roles alternate between user and
    assistant.
    """
    default_role = when(col("turn") % 2 == 0, "user").otherwise("assistant")
    message = struct(
        "turn", "message_id", coalesce("role", default_role).alias("role"), "text"
    )
    chunks = linked.groupBy(
        "conversation_id", "thread_id", expr(f"turn div {max_turns}")
    ).agg(
        F.min("turn").alias("first_turn"),
        min_by("parent_id", "turn").alias("replies_to"),
        count("*").alias("n_turns"),
        sort_array(collect_list(message)).alias("messages"),
    )
    turns = transform(
        "messages", lambda turn: format_string(turn_format, turn.role, turn.text)
    )
    columns = (
        "conversation_id",
        "thread_id",
        "first_turn",
        "replies_to",
        "n_turns",
        "messages",
    )
    return chunks.select(*columns, array_join(turns, "").alias("chat"))


def _normalize_text(text: Column) -> Column:
    """Normalize line endings, trim whitespace around leading quote marks and drop attributions."""
    text = regexp_replace(coalesce(text, lit("")), r"\r\n?", "\n")
    return regexp_replace(regexp_replace(text, _QUOTE_MARK, ">"), _ATTRIBUTION, "")


def _hash_fragments(messages: DataFrame) -> DataFrame:
    """Explode messages into hashed paragraphs and lines, with quote `level` and length in `chars`.

    Two extra fragments each hash an entire quote level together with the next deeper one. They are
    assigned level 0, so that the quoted one takes precedence over all other matches.
    """
    normalized = regexp_replace(lower("text"), _IGNORED_CHARS, "$1")
    passages = transform(
        regexp_extract_all(normalized, lit(_PASSAGE), 0),
        lambda passage: struct(
            (length(passage) - length(ltrim(passage, lit(">")))).alias("level"),
            split(replace(passage, lit(">")), "\n").alias("lines"),
        ),
    )

    def make_fragment(
        key: Column, is_quote: Column, level: Column, chars: Column
    ) -> Column:
        fields = {"key": key, "is_quote": is_quote, "level": level, "chars": chars}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def hash_passage(passage: Column) -> Column:
        texts = array_union(passage.lines, array(array_join(passage.lines, "")))
        level = passage.level
        return transform(
            texts, lambda t: make_fragment(xxhash64(t), level > 0, level, length(t))
        )

    def get_level_text(level: int) -> Column:
        level_passages = F.filter("passages", lambda passage: passage.level == level)
        return array_join(flatten(level_passages.lines), "")

    def hash_with_context(level: int) -> Column:
        text = get_level_text(level)
        context = get_level_text(level + 1)
        chars = least(length(text), length(context))
        return make_fragment(xxhash64(text, context), lit(level > 0), lit(0), chars)

    fragments = flatten(transform("passages", hash_passage))
    fragments = concat(fragments, array(hash_with_context(0), hash_with_context(1)))
    parsed = messages.select("message_id", "stretch", passages.alias("passages"))
    return parsed.select("message_id", "stretch", inline(fragments)).filter("chars > 0")


def _join_quote_sources(messages: DataFrame) -> DataFrame:
    """Join each quoted fragment to its latest earlier source (`writer`) with the same key, if any.

    The lookup searches the quote's own id range, then falls back to one aggregated row per earlier
    range. This avoids both a many-to-many join and a skewed task for common passages.
    """
    quantiles = [i / _NUM_ID_RANGES for i in range(1, _NUM_ID_RANGES)]
    boundaries = messages.agg(percentile_approx("message_id", quantiles)).first()[
        0
    ] or [0]
    range_id = size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("message_id"))
    )
    fragments = materialize(
        _hash_fragments(messages.withColumn("stretch", range_id)), "pieces"
    )

    preceding = (Window.unboundedPreceding, -1)
    across_ranges = Window.partitionBy("key").orderBy("stretch").rowsBetween(*preceding)
    within_range = Window.partitionBy("key", "stretch").orderBy(
        "message_id", desc("is_quote")
    )
    latest_source = F.max(when(~col("is_quote"), col("message_id")))
    range_sources = fragments.groupBy("key", "stretch").agg(
        latest_source.alias("latest")
    )
    prior_sources = range_sources.select(
        "key", "stretch", F.max("latest").over(across_ranges).alias("far")
    )
    quotes = fragments.withColumn(
        "near", latest_source.over(within_range.rowsBetween(*preceding))
    ).filter("is_quote")
    quotes = quotes.join(
        prior_sources.filter("far IS NOT NULL"), ["key", "stretch"], "left"
    )
    return quotes.select(
        "message_id", "level", "chars", coalesce("near", "far").alias("writer")
    )


def _select_parents(quotes: DataFrame, min_match_chars: int) -> DataFrame:
    matches = quotes.repartition("message_id").groupBy("message_id", "level", "writer")
    matches = matches.agg(F.sum("chars").alias("chars"))
    quoted_chars = F.sum("chars").over(Window.partitionBy("message_id", "level"))
    matches = matches.withColumn(
        "needed", least(quoted_chars / 2, lit(min_match_chars))
    )
    candidates = matches.filter("writer IS NOT NULL AND chars >= needed")
    parent = max_by("writer", struct(-col("level"), "chars", "writer"))
    return candidates.groupBy("message_id").agg(parent.alias("parent_id"))


def _with_roots(links: DataFrame) -> DataFrame:
    """Resolve each message's thread root by pointer doubling, in O(log depth) iterations.

    Parents always precede their replies, so the graph is acyclic.
    """
    replies = links.filter("parent_id IS NOT NULL").groupBy("parent_id")
    first_replies = materialize_lookup_table(
        replies.agg(F.min("message_id").alias("first_reply")), "replies"
    )
    paths = links.join(first_replies, "parent_id", "left").selectExpr(
        "message_id",
        "parent_id",
        "coalesce(parent_id, message_id) AS thread_id",
        "CAST(parent_id IS NOT NULL AS long) AS turn",
        "IF(first_reply <=> message_id, NULL, message_id) AS conversation_id",
        "parent_id IS NULL AS at_root",
    )
    while not paths.filter("NOT at_root").isEmpty():
        unresolved = paths.filter("NOT at_root").alias("own")
        ancestors = paths.alias("above")
        extended = unresolved.join(
            ancestors, expr("own.thread_id = above.message_id")
        ).selectExpr(
            "own.message_id",
            "own.parent_id",
            "above.thread_id",
            "own.turn + above.turn AS turn",
            "coalesce(own.conversation_id, above.conversation_id) AS conversation_id",
            "above.at_root",
        )
        paths = materialize(extended.unionByName(paths.filter("at_root")), "paths")
    return paths.drop("at_root")
