"""Turning threads whose messages quote each other into chats, in built-in functions only.

A quoted line starts with one ``>`` for each level, and a passage is a run of lines at one level.
Passages are hashed by sentence and by line, in lower case and with white space collapsed, so a
quotation is recognised even if it was wrapped again or is only part of the original.

Each text is parsed once, where it lies. The links are found from the hashes alone, and the texts
are shuffled once, at the end and without their quotations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import bind_once, prevent_pushdown
from cupel.llm.groups import deduplicate_by_key
from cupel.llm.reply_order import (
    SHORT_CONVERSATION_THRESHOLD,
    conversation_key,
    with_reply_order,
)
from cupel.operators.skew import join_lookup
from cupel.scratch import materialize, scratch_folder

# Of these flags, m makes ^ and $ match at each line, and d makes only a line feed end one.
_MULTILINE_FLAGS = "(?md)"
_QUOTE_MARKER = r"[ \t]*+>"
_PASSAGE = rf"^((?:{_QUOTE_MARKER})*+)[^\S\n]*+\S.*+(?:\n\1(?!{_QUOTE_MARKER})[^\S\n]*+\S.*+)*+"
_FENCED_CODE = r"^```.*+(?:\n(?!```).*+)*+\n```"
_ATTRIBUTION_VERB = "(?:wrote|writes|said|schrieb|a écrit|escribió)"
_ATTRIBUTION = rf"(?=.*+\n{{1,2}}+{_QUOTE_MARKER}).{{0,200}}{_ATTRIBUTION_VERB} ?:[ \t]*+\n{{1,2}}+"
_QUOTATION = rf"(?:{_ATTRIBUTION})?(?:^{_QUOTE_MARKER}.*+\n*+)++"
# Any white space within a line other than one plain space, which needs no replacing.
_IRREGULAR_WHITESPACE = r"[\t\x0B\f\r][^\S\n]*+| [^\S\n]++"


def link_quotations(
    messages: DataFrame, short: int = SHORT_CONVERSATION_THRESHOLD
) -> DataFrame:
    """Rebuild the conversations of ``conv_id``, ``turn``, ``role`` and ``text`` without quotes.

    A passage's original is the first message of the conversation that has it unquoted, if that
    comes before the quoting one. At each level, a message quotes the original with which it shares
    the most characters, the latest on a tie. It replies to the one it quotes at the outermost
    level that has any, or else to the message before it. Fenced code is never a quotation.

    Returns one row per message:

    * ``conv_id``, ``turn`` and ``role``;
    * ``text`` without its quoted lines and their "... wrote:" lines, otherwise as it was;
    * ``reply_to``, the turn that it answers, and its ``depth`` below the first message;
    * ``position``, from 0, with each message followed by its replies in the order of their turns;
    * ``quotes``, each quoted ``level`` with the ``turn`` of its original, null if none was found.

    Identical rows are one message. Null ids form one conversation, a null turn comes first, and
    messages that share a turn are ordered by a hash of their content. A null text stays null.
    Conversations of up to ``short`` messages are ordered in one pass, and longer ones by many
    tasks in several, with the same result.
    """
    parsed = materialize(_parse_messages(messages))
    with scratch_folder(messages.sparkSession) as scratch:
        links = materialize(_resolve_quote_links(parsed), scratch)
        placed = materialize(with_reply_order(links, scratch, short))

    def by_turn(quote: Column) -> Column:
        return F.struct(
            quote["level"].alias("level"), quote["original"]["turn"].alias("turn")
        )

    texts = deduplicate_by_key(parsed.select("message", "role", "text"), "message")
    return texts.join(placed, "message").select(
        "message.conv_id",
        "message.turn",
        "role",
        "text",
        F.col("parent.turn").alias("reply_to"),
        "depth",
        "position",
        F.transform("quotes", by_turn).alias("quotes"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Each row's ``message`` key, its own text, and the passages it has ``said`` and ``quoted``."""
    role, text, unix, stripped = map(F.col, ("role", "text", "unix", "stripped"))
    content = F.xxhash64(role.isNull(), role, text.isNull(), text).alias("hash")
    marked = F.when(text.contains(">"), _replace_literal(text, "\r\n", "\n"))
    unquoted = F.regexp_replace(
        unix, f"{_MULTILINE_FLAGS}^(?:({_FENCED_CODE})|{_QUOTATION})", "$1"
    )
    has_quotes = F.octet_length(stripped) < F.octet_length(unix)
    # A quotation at the end of a text leaves blank lines behind.
    own_text = F.when(has_quotes, F.rtrim(stripped, F.lit("\n"))).otherwise(text)
    outside_code = F.regexp_replace(unix, _MULTILINE_FLAGS + _FENCED_CODE, "")
    quoting = F.when(
        has_quotes, F.when(unix.contains("```"), outside_code).otherwise(unix)
    )
    return (
        messages.select(
            F.struct("conv_id", "turn", content).alias("message"), role, text
        )
        .withColumn("unix", prevent_pushdown(marked))
        .withColumn("stripped", prevent_pushdown(unquoted))
        .withColumn("text", prevent_pushdown(own_text))
        .select(
            "message",
            role,
            text,
            _hash_segments(text).alias("said"),
            _extract_quoted_segments(quoting).alias("quoted"),
        )
    )


def _hash_segments(text: Column) -> Column:
    """The distinct hashes of a text's sentences and lines."""
    passages = F.regexp_extract_all(text, F.lit(_MULTILINE_FLAGS + _PASSAGE), 0)
    units = F.flatten(F.transform(passages, _split_segments))
    return F.array_distinct(F.transform(units, lambda unit: F.xxhash64(unit)))


def _extract_quoted_segments(text: Column) -> Column:
    """The ``level``, ``hash`` and ``length`` of each quoted sentence and line."""

    def hashed(passage: Column) -> Column:
        def at_level(level: Column) -> Column:
            def described(unit: Column) -> Column:
                figures = F.xxhash64(unit).alias("hash"), F.length(unit).alias("length")
                return F.struct(level.alias("level"), *figures)

            return F.transform(F.array_distinct(_split_segments(passage)), described)

        return bind_once(
            F.regexp_count(passage, F.lit(rf"\G{_QUOTE_MARKER}")), at_level
        )

    passages = F.regexp_extract_all(
        text, F.lit(f"{_MULTILINE_FLAGS}^(?={_QUOTE_MARKER}){_PASSAGE}"), 0
    )
    return F.flatten(F.transform(passages, hashed))


def _split_segments(passage: Column) -> Column:
    """A passage's lines and sentences: without marks, in lower case, and with single spaces."""

    def with_sentences(lines: Column) -> Column:
        sentences = _replace_literal(lines, "\n", " ")
        for stop in ".!?":
            sentences = _replace_literal(sentences, f"{stop} ", f"{stop}\n")
        return F.split(F.concat_ws("\n", lines, sentences), "\n")

    spaced = F.regexp_replace(passage, _IRREGULAR_WHITESPACE, " ")
    unmarked = F.regexp_replace(F.ltrim(spaced, F.lit("> ")), r"\n[> ]++", "\n")
    return bind_once(
        F.lower(F.rtrim(_replace_literal(unmarked, " \n", "\n"))), with_sentences
    )


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _resolve_quote_links(parsed: DataFrame) -> DataFrame:
    """Each distinct ``message``, its ``quotes`` by level, and the one it has thereby ``answered``.

    Repeats of a row multiply all its shares alike, so they need not be dropped first.
    """
    key = ["hash", "conversation"]
    conversation = conversation_key()
    said = parsed.select("message", conversation, F.explode("said").alias("hash"))
    originals = said.groupBy(key).agg(F.min("message").alias("first"))
    quoted = parsed.select("message", conversation, F.inline("quoted"))
    # No passage is quoted more often than its conversation quotes at all.
    busiest = quoted.groupBy("conversation").count().agg(F.max("count")).first()[0]
    matched = join_lookup(quoted, originals, key, row_count=busiest or 0)

    original = F.when(F.col("first") < F.col("message"), F.col("first")).alias(
        "original"
    )
    shares = matched.groupBy("message", "level", original).agg(
        F.sum("length").alias("shared")
    )
    best = F.max_by("original", F.struct(F.isnotnull("original"), "shared", "original"))
    levels = shares.groupBy("message", "level").agg(best.alias("original"))
    return (
        levels.select("message", F.struct("level", "original").alias("quote"))
        .unionByName(parsed.select("message"), allowMissingColumns=True)
        .groupBy("message")
        .agg(F.sort_array(F.collect_list("quote")).alias("quotes"))
        .withColumn("answered", F.get(F.array_compact("quotes.original"), 0))
    )
