"""Link and order the messages of conversations small enough to fit in a single row.

One shuffle groups the messages by conversation. Array expressions then match quoted passages to their
source messages and traverse the reply tree. Messages are indexed from 0 in turn order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barlab.functions.formulas import project, aggregate_by
from barlab.llm.columns import let, named_struct


def link_and_order(parsed_df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Return messages with ``quotes``, ``reply_to``, ``position`` and ``depth``, partitioned by ``conv_id``.

    Each row of ``parsed_df`` has its quote-stripped ``text`` and its unquoted (``said``) and ``quoted``
    passages. Messages are sorted and deduplicated on ``sort_columns`` within each conversation.
    """
    message_struct = (
        f"struct(struct({', '.join(sort_columns)}) AS key, text, said, quoted)"
    )
    conversations_df = aggregate_by(
        parsed_df, ["conv_id"], received=f"sort_array(collect_list({message_struct}))"
    )
    exploded_df = conversations_df.selectExpr(
        "conv_id", f"posexplode_outer({_sort_by_reply_path()}) AS (position, placed)"
    )
    fields = (
        f"placed.{name}" for name in ("turn", "role", "text", "quotes", "reply_to")
    )
    return project(
        exploded_df,
        "conv_id",
        *fields,
        position="bigint(position)",
        depth="bigint(size(placed.path) - 1)",
    )


def _sort_by_reply_path() -> str:
    """Return SQL that sorts messages by their ``path`` from the root, giving depth-first reply order."""
    passages = f"transform(message.said, hashed -> {named_struct(passage_hash='hashed', original='at')})"
    link_sort_key = named_struct(
        level="link.level", longest="-link.n_chars", latest="-link.original"
    )
    best_link = f"array_min(transform(own, link -> {link_sort_key}))"
    extended_paths = (
        "known || array(coalesce(get(known, parent), array()) || array(size(known)))"
    )
    quote_struct = named_struct(
        level="link.level", turn="messages[link.original].key.turn"
    )
    threaded_message = named_struct(
        path="paths[at]",
        turn="message.key.turn",
        role="message.key.role",
        text="message.text",
        quotes=f"sort_array(transform(links[at], link -> {quote_struct}))",
        reply_to="get(messages, parents[at]).key.turn",
    )
    return let(
        f"sort_array(transform(messages, (message, at) -> {threaded_message}))",
        messages="filter(received, (message, at) -> NOT message.key <=> get(received, at - 1).key)",
        originals=f"sort_array(flatten(transform(messages, (message, at) -> {passages})))",
        links=f"transform(messages, (message, at) -> {_find_quote_links()})",
        parents=f"transform(links, (own, at) -> coalesce(-{best_link}.latest, at - 1))",
        paths=f"aggregate(parents, CAST(array() AS ARRAY<ARRAY<INT>>), (known, parent) -> {extended_paths})",
    )


def _find_quote_links() -> str:
    """Return SQL that counts the characters ``message`` quotes, per level and ``original`` before index ``at``."""
    source = named_struct(
        level="quote.level", original=_find_source_message("quote.passage_hash")
    )
    resolved_quotes = f"transform(message.quoted, quote -> {named_struct(source=source, n_chars='quote.n_chars')})"
    n_chars = "aggregate(matches, 0L, (total, match) -> total + IF(match.source = source, match.n_chars, 0))"
    link_struct = named_struct(
        level="source.level", original="source.original", n_chars=n_chars
    )
    return let(
        f"transform(array_distinct(matches.source), source -> {link_struct})",
        matches=f"filter({resolved_quotes}, match -> match.source.original < at)",
    )


def _find_source_message(passage_hash: str) -> str:
    """Return SQL for the first message containing the passage, or null if there is none.

    Uses binary search because a message can contain a large number of passages.
    """
    search_step = f"IF(get(originals, low + shiftleft(1, bit) - 1).passage_hash < {passage_hash}, shiftleft(1, bit), 0)"
    lower_bound = f"aggregate(sequence(int(log2(size(originals) + 1)), 0), 0, (low, bit) -> low + {search_step})"
    return let(
        f"IF(found.passage_hash = {passage_hash}, found.original, NULL)",
        found=f"get(originals, {lower_bound})",
    )
