"""Convert email and forum threads with quoted replies into clean chat transcripts.

Quoted passages are hashed and joined to the messages where they first appeared. This identifies each
message's parent, so a conversation can be sorted in reply order and its quotes stripped. Only built-in
Spark functions are used. Texts are parsed once, map-side, so quoted text is never shuffled.

Short conversations need one shuffle (see ``short_threads``). Long conversations produce the same result
through joins on hashes and message indices, which distribute the work across any number of tasks.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barlab.functions.formulas import with_columns, project, aggregate_by
from barlab.llm import short_threads
from barlab.llm.columns import TEXT_OR_EMPTY, indices, let, named_struct, string
from barlab.llm.reply_order import compute_depth_first_order
from barlab.llm.tables import broadcast_if_small, materialize, with_row_index
from barlab.operators.joins import skew_aware_join

MESSAGES_PER_PART = 256
MAX_MESSAGES_PER_TASK = 256
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"

_MESSAGE_ORDER = ("conv_id", "no_turn", "turn", "role", "text_hash")

_QUOTE_PREFIX_PATTERN = string(r"^[ \t]*>[> \t]*")
_CODE_FENCE_PATTERN = string(r"\n(?=```)")
_ATTRIBUTION_PATTERN = string(
    r"(?i)(wrote|writes|said|schrieb[^:]{0,80}|a écrit|escribió) ?:\s*$"
)
_SENTENCE_END_PATTERN = string(r"[.!?\n](?:(?<!\n)(?=\s)|(?=\n))")
_NON_WORD_PATTERN = string(r"[^\p{L}\p{N}\r\n]+")


def thread_messages(
    messages: DataFrame, max_task_messages: int = MAX_MESSAGES_PER_TASK
) -> DataFrame:
    """Link and order ``messages`` (``conv_id``, ``turn``, ``role``, ``text``), and strip their quotes.

    A line's quote *level* is its number of leading ``>`` markers, outside fenced code. Adds these columns:

    - ``quotes``: the ``turn`` of every earlier message quoted, per level. Passages are whole sentences or
      lines, matched on letters and digits only, so rewrapped quotes still match.
    - ``reply_to``: the most-quoted turn at the lowest matched level, defaulting to the previous turn.
    - ``position`` and ``depth``: from a depth-first traversal of the conversation's reply tree.

    Quoted lines, matched or not, are removed from ``text`` along with attributions such as "Kim wrote:".
    Null text becomes empty. Rows are deduplicated on the four input columns; other columns are ignored.
    Rows with a null ``conv_id`` form one conversation. Null turns sort last, and ties are broken by role
    and text hash. Conversations with more than ``max_task_messages`` rows are distributed across tasks,
    which does not affect the result.
    """
    return reduce(
        DataFrame.union, _thread_by_conversation_size(messages, max_task_messages)
    )


def build_transcripts(
    messages: DataFrame,
    messages_per_part: int = MESSAGES_PER_PART,
    max_task_messages: int = MAX_MESSAGES_PER_TASK,
) -> DataFrame:
    """Combine ``thread_messages`` and ``format_conversations`` without reshuffling short conversations."""
    threaded_dfs = _thread_by_conversation_size(messages, max_task_messages)
    return reduce(
        DataFrame.union,
        (
            format_conversations(threaded_df, messages_per_part)
            for threaded_df in threaded_dfs
        ),
    )


def format_conversations(
    threaded_df: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Render the result of ``thread_messages`` as ChatML, one row per conversation and ``part``.

    Conversations longer than ``messages_per_part`` are split into multiple parts. ``turns`` and
    ``reply_to`` list all messages in reply order; ``text`` omits quote-only messages. A null role is
    rendered as "unknown". ChatML markers inside a message are escaped so that it cannot inject a turn.
    """
    content = (
        r"replace(concat(coalesce(role, 'unknown'), '\n', text), '<|im_', '< |im_')"
    )
    rendered = rf"IF(text RLIKE '\\S', concat({string(MESSAGE_START)}, {content}, {string(MESSAGE_END)}, '\n'), '')"
    parts_df = aggregate_by(
        with_columns(
            threaded_df, part=f"position DIV {messages_per_part:d}", rendered=rendered
        ),
        ["conv_id", "part"],
        n_messages="count(*)",
        n_quoting="count_if(size(quotes) > 0)",
        ordered="sort_array(collect_list(struct(position, turn, reply_to, rendered)))",
    )
    output_exprs = {
        "turns": "ordered.turn",
        "reply_to": "ordered.reply_to",
        "text": "array_join(ordered.rendered, '')",
    }
    return project(
        parts_df, "conv_id", "part", "n_messages", "n_quoting", **output_exprs
    )


def _thread_by_conversation_size(
    messages: DataFrame, max_task_messages: int
) -> list[DataFrame]:
    """Return one threaded DataFrame for short conversations and another for long ones, if any exist."""
    input_df = messages.select("conv_id", "turn", "role", "text")
    long_counts_df = (
        input_df.groupBy("conv_id").count().filter(f"count > {max_task_messages:d}")
    )
    long_ids_df = materialize(
        project(long_counts_df, long_id="conv_id"), "long-conversations"
    )
    if not (n_long := long_ids_df.count()):
        return [_thread_short_conversations(input_df)]
    long_ids_df = broadcast_if_small(long_ids_df, n_long)
    is_long = expr("conv_id <=> long_id")
    return [
        _thread_short_conversations(input_df.join(long_ids_df, is_long, "anti")),
        _thread_long_conversations(input_df.join(long_ids_df, is_long, "semi")),
    ]


def _thread_short_conversations(messages: DataFrame) -> DataFrame:
    return short_threads.link_and_order(_parse_messages(messages), _MESSAGE_ORDER[1:])


def _thread_long_conversations(messages: DataFrame) -> DataFrame:
    parsed_df = materialize(
        with_columns(_parse_messages(messages), row_id="monotonically_increasing_id()"),
        "messages",
    )
    deduplicated_df = aggregate_by(parsed_df, _MESSAGE_ORDER, row_id="min(row_id)")
    indexed_df = with_row_index(deduplicated_df, "message", *_MESSAGE_ORDER)
    quotations_df = _match_quotations(
        parsed_df.join(indexed_df.select("row_id", "message"), "row_id")
    )
    tree_df = materialize(_build_reply_tree(indexed_df, quotations_df), "replies")
    threaded_df = parsed_df.join(
        tree_df.join(compute_depth_first_order(tree_df), "message"), "row_id"
    )
    return threaded_df.select(
        "conv_id", "turn", "role", "text", "quotes", "reply_to", "position", "depth"
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Strip quotes from ``text`` and hash each message's unquoted (``said``) and ``quoted`` passages."""
    texts_df = project(messages, "conv_id", "turn", "role", text=TEXT_OR_EMPTY)
    unquoted_blocks, quoted_blocks = (
        f"filter(blocks, block -> block.level {op} 0)" for op in ("=", ">")
    )
    return project(
        with_columns(
            texts_df,
            no_turn="turn IS NULL",
            text_hash="xxhash64(text)",
            blocks=_split_quote_blocks(),
        ),
        *_MESSAGE_ORDER,
        text=rf"btrim(array_join({unquoted_blocks}.body, '\n'), '\n')",
        said=f"{_extract_passages(unquoted_blocks)}.passage_hash",
        quoted=_extract_passages(quoted_blocks),
    )


def _split_quote_blocks() -> str:
    """Return SQL that splits ``text`` into blocks by quote ``level``, stripping markers from each ``body``."""
    quote_prefix = f"IF(number % 2 = 0 AND contains(line, '>'), regexp_extract(line, {_QUOTE_PREFIX_PATTERN}, 0), '')"
    level = "length(marks) - length(replace(marks, '>', ''))"
    line = let(
        named_struct(level=level, body="substring(line, length(marks) + 1)"),
        marks=quote_prefix,
    )
    # Odd-indexed sections are inside a code fence.
    sections = rf"split('\n' || replace(text, '\r', ''), {_CODE_FENCE_PATTERN})"
    next_level = "get(marked, at + IF(get(marked, at + 1).body = '', 2, 1)).level"
    is_attribution = f"coalesce({next_level} > line.level, false) AND line.body RLIKE {_ATTRIBUTION_PATTERN}"
    body = r"array_join(slice(lines, start + 1, coalesce(get(starts, at + 1), size(lines)) - start).body, '\n')"
    return let(
        f"transform(starts, (start, at) -> {named_struct(level='lines[start].level', body=body)})",
        marked=rf"flatten(transform({sections}, (section, number) -> transform(split(section, '\n'), line -> {line})))",
        lines=f"filter(marked, (line, at) -> NOT ({is_attribution}))",
        starts=f"filter({indices('size(lines)')}, at -> at = 0 OR lines[at].level != lines[at - 1].level)",
    )


def _extract_passages(blocks: str) -> str:
    """Return SQL for the quote level, hash and length of each block's distinct normalized sentences and lines."""
    # Bodies contain no carriage returns, so use them as sentence delimiters and normalize each body in one pass.
    delimited_body = (
        rf"replace(regexp_replace(block.body, {_SENTENCE_END_PATTERN}, '\r'), ' ', '')"
    )
    passages = let(
        r"array_union(split(replace(bare, '\n', ''), '\r'), split(replace(bare, '\r', ''), '\n'))",
        bare=f"upper(regexp_replace({delimited_body}, {_NON_WORD_PATTERN}, ''))",
    )
    passage_struct = named_struct(
        level="block.level", passage_hash="xxhash64(passage)", n_chars="length(passage)"
    )
    return f"flatten(transform({blocks}, block -> transform(array_remove({passages}, ''), passage -> {passage_struct})))"


def _match_quotations(parsed_df: DataFrame) -> DataFrame:
    """Count the characters each message quotes, per quote level and earlier source message (``original``)."""
    # Wrap the conversation id in a struct to make the join null-safe.
    keyed_df = with_columns(parsed_df, conversation="struct(conv_id)")
    join_keys = ["conversation", "passage_hash"]
    unquoted_df = project(
        keyed_df, "conversation", "message", "turn", passage_hash="explode(said)"
    )
    originals_df = aggregate_by(
        unquoted_df,
        join_keys,
        original="min(message)",
        original_turn="min_by(turn, message)",
    )
    quoted_df = keyed_df.selectExpr("conversation", "message", "inline(quoted)")
    matches_df = skew_aware_join(quoted_df, originals_df, join_keys).filter(
        "original < message"
    )
    return aggregate_by(
        matches_df,
        ["message", "level", "original", "original_turn"],
        n_chars="sum(n_chars)",
    )


def _build_reply_tree(indexed_df: DataFrame, quotations_df: DataFrame) -> DataFrame:
    quote_links_df = aggregate_by(
        quotations_df,
        ["message"],
        answered="min_by(struct(original, original_turn), struct(level, -n_chars, -original))",
        quotes="sort_array(collect_list(struct(level, original_turn AS turn)))",
    )
    current_df = project(
        indexed_df, "message", "row_id", conversation="struct(conv_id)"
    )
    previous_df = indexed_df.selectExpr(
        "message + 1 AS message",
        "struct(conv_id) AS conversation",
        "message AS original",
        "turn AS original_turn",
    )
    linked_df = current_df.join(previous_df, ["message", "conversation"], "left").join(
        quote_links_df, "message", "left"
    )
    return project(
        with_columns(
            linked_df, answered="coalesce(answered, struct(original, original_turn))"
        ),
        "message",
        "row_id",
        parent="answered.original",
        reply_to="answered.original_turn",
        quotes="coalesce(quotes, array())",
    )
