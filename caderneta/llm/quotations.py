"""Reconstruct conversation threads from email or forum messages by matching quoted text.

Messages have the columns `message_id` (long), `sent_at` (long or timestamp), `role` and `text`. A line's quote level
is its number of leading `>` markers. Each level's text is split into roughly sentence-length passages, which are
normalised and hashed so that quotes still match after trimming or rewrapping. A quoted passage is attributed to the
latest earlier message that contains it unquoted, and a message's parent is the one it quotes at the shallowest level.

Each text is parsed once, before any shuffle. Linking reads only hashes, and quoted text is never stored or shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.llm.arrays import let
from caderneta.llm.corpus import materialize_columnar, text_or_empty
from caderneta.operators.bounded import broadcast_if_small
from caderneta.operators.joins import lookup_join
from caderneta.operators.running import with_running_aggregates
from caderneta.session import materialize

MIN_QUOTED_CHARS = 8
TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)*+"
# An attribution such as "On Monday, Ana wrote:", in English, German, French, Spanish or Portuguese.
_ATTRIBUTION_PATTERN = (
    r"(?iU)\b(?:wrote|writes|schrieb|a écrit|escribió|escreveu)\b.{0,200}:\s*$"
)
_PASSAGE_END_PATTERN = r"[.!?。](?:\s|$)"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]+"


def link_replies(
    messages: DataFrame, min_quoted_chars: int = MIN_QUOTED_CHARS
) -> DataFrame:
    """Return each message's `conversation_id`, zero-based `turn`, `message_id`, `parent_id`, `role` and unquoted `text`.

    The parent is an earlier message with at least `min_quoted_chars` alphanumeric characters quoted, chosen by
    shallowest quote level, then most characters quoted, then recency. If the true parent is missing, a deeper quote
    links to the nearest ancestor. A shorter quote, such as "Yes.", counts if it is all that the parent wrote. If deeper
    quotes accompany it, the parent must have quoted some of them too, which disambiguates identical short messages.

    A message's first reply continues its conversation, whose id is that of its first message. Each later reply starts
    a new conversation at turn 0, with `parent_id` marking the branch point.

    Messages are ordered by `sent_at`, nulls first, then by id. Null ids are dropped, and duplicate ids are resolved by
    keeping the first row by time, role and text hash. Null text is treated as empty, and null roles are preserved.
    Texts are never truncated. Other columns are ignored, and empty input gives an empty result.
    """
    deduped = _deduplicate_messages(
        materialize_columnar(_parse_messages(messages, min_quoted_chars))
    )
    parents = materialize(_find_parents(deduped, min_quoted_chars))

    first_replies = parents.groupBy("parent_id").agg(
        F.min("message")["message_id"].alias("message_id")
    )
    links = parents.select("message.message_id", "parent_id")
    threaded = deduped.join(links, "message_id", "left").join(
        _resolve_reply_chains(first_replies), "message_id", "left"
    )
    return threaded.select(
        F.coalesce("head", "message_id").alias("conversation_id"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        "message_id",
        "parent_id",
        "role",
        "text",
    )


def format_conversations(
    turns: DataFrame, template: str = TURN_TEMPLATE, part_turns: int = 256
) -> DataFrame:
    """Format `link_replies` output as chats with `conversation_id`, `part`, `replies_to`, `message_ids` and `text`.

    `template` takes a turn's role (`unknown` if null) and text. Conversations longer than `part_turns` turns are
    split across rows to bound row size. `replies_to` is the parent of a part's first turn.
    """
    formatted_turn = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "text"
    ).alias("shown")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "message_id", "parent_id", formatted_turn))
    )
    part = F.floor(F.col("turn") / part_turns).alias("part")
    parts = turns.groupBy("conversation_id", part).agg(sorted_turns.alias("turns"))
    return parts.select(
        "conversation_id",
        "part",
        F.col("turns")[0]["parent_id"].alias("replies_to"),
        F.col("turns.message_id").alias("message_ids"),
        F.array_join("turns.shown", "").alias("text"),
    )


def parse_quoted_lines(text: Column) -> Column:
    """Parse each line into its quote `level` (0 if unquoted) and the `content` after the quote prefix.

    An attribution line is dropped if a deeper quote follows it, directly or after one blank line.
    """

    def parse_line(line: Column) -> Column:
        def split_prefix(prefix: Column) -> Column:
            level = F.length(prefix) - F.length(F.replace(prefix, F.lit(">")))
            return F.struct(
                level.alias("level"),
                F.substr(line, F.length(prefix) + 1).alias("content"),
            )

        return let(F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), split_prefix)

    def drop_attributions(lines: Column) -> Column:
        def is_content(line: Column, index: Column) -> Column:
            next_line = F.get(
                lines,
                index
                + F.when(F.trim(F.get(lines, index + 1)["content"]) == "", 2).otherwise(
                    1
                ),
            )
            return F.when(
                next_line["level"] > line["level"],
                ~line["content"].rlike(_ATTRIBUTION_PATTERN),
            ).otherwise(True)

        return F.filter(lines, is_content)

    return let(F.transform(F.split(text, r"\r?\n"), parse_line), drop_attributions)


def strip_quoted_lines(lines: Column) -> Column:
    """Join the unquoted lines from `parse_quoted_lines` into one text, trimming leading and trailing empty lines."""
    unquoted = F.filter(lines, lambda line: line["level"] == 0)
    return F.btrim(F.array_join(unquoted["content"], "\n"), F.lit("\n"))


def passages(parsed_lines: Column) -> Column:
    """Split `parse_quoted_lines` output into passages: `level`, plus hash and count of the lowercased alphanumerics."""

    def split_paragraph(lines: Column) -> Column:
        def make_passage(normalised_text: Column) -> Column:
            passage_hash = F.xxhash64(normalised_text).alias("passage")
            return F.struct(
                lines[0]["level"].alias("level"),
                passage_hash,
                F.length(normalised_text).alias("chars"),
            )

        sentences = F.split(
            F.lower(F.array_join(lines["content"], " ")), _PASSAGE_END_PATTERN
        )
        normalised = F.transform(
            sentences,
            lambda sentence: F.regexp_replace(sentence, _NON_ALPHANUMERIC_PATTERN, ""),
        )
        return F.transform(
            F.array_remove(F.array_distinct(normalised), ""), make_passage
        )

    def extract_passages(lines: Column) -> Column:
        def is_paragraph_start(index: Column) -> Column:
            line = F.get(lines, index)
            previous = F.get(lines, index - 1)
            return ~line["level"].eqNullSafe(previous["level"]) | (
                F.trim(line["content"]) == ""
            )

        def slice_paragraphs(boundaries: Column) -> Column:
            starts, ends = (
                F.slice(boundaries, first, F.size(boundaries) - 1) for first in (1, 2)
            )
            return F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )

        paragraphs = let(
            F.filter(F.sequence(F.lit(0), F.size(lines)), is_paragraph_start),
            slice_paragraphs,
        )
        return F.flatten(F.transform(paragraphs, split_paragraph))

    return let(parsed_lines, extract_passages)


def _short_turn_passages(
    lines: Column, base_passages: Column, min_quoted_chars: int
) -> Column:
    """Build extra passages for each quote level in `lines` where none of `base_passages` is long enough to link.

    Each hashes the level's full content with one deeper passage and that passage's relative depth. The level is also
    hashed on its own if it is unquoted or has no deeper passages. All extra passages meet `min_quoted_chars`.
    """

    def build_for_level(level: Column) -> Column:
        def make_passage(digest: Column, chars: Column) -> Column:
            return F.struct(
                level.alias("level"),
                digest.alias("passage"),
                (chars + min_quoted_chars).alias("chars"),
            )

        def add_context(level_hash: Column, quotes: Column) -> Column:
            def hash_with_quote(quote: Column) -> Column:
                return make_passage(
                    F.xxhash64(level_hash, quote["level"] - level, quote["passage"]),
                    quote["chars"],
                )

            standalone = F.array_repeat(
                make_passage(level_hash, F.lit(0)),
                ((level == 0) | (F.size(quotes) == 0)).cast("int"),
            )
            return F.concat(standalone, F.transform(quotes, hash_with_quote))

        hashes = F.array_distinct(
            F.filter(base_passages, lambda passage: passage["level"] == level)[
                "passage"
            ]
        )
        content = F.array_join(
            F.filter(lines, lambda line: line["level"] == level)["content"], ""
        )
        # For a turn with no alphanumerics, such as an emoji, hash its non-whitespace characters instead.
        symbols = F.when(F.size(hashes) == 0, F.regexp_replace(content, r"\s+", ""))
        deeper = F.filter(base_passages, lambda quote: quote["level"] > level)
        extra = let(
            F.xxhash64(hashes, symbols),
            lambda level_hash: let(
                deeper, lambda quotes: add_context(level_hash, quotes)
            ),
        )
        return F.when(~symbols.eqNullSafe(""), extra)

    linkable_levels = F.filter(
        base_passages, lambda passage: passage["chars"] >= min_quoted_chars
    )["level"]
    return F.flatten(
        F.array_compact(
            F.transform(
                F.array_except(lines["level"], linkable_levels), build_for_level
            )
        )
    )


def _parse_messages(messages: DataFrame, min_quoted_chars: int) -> DataFrame:
    """Parse messages with a non-null id into their unquoted `text`, `passages` and a unique row id, `place`."""
    parsed_cols = F.xxhash64(text_or_empty()).alias("text_hash"), parse_quoted_lines(
        text_or_empty()
    ).alias("lines")
    parsed = messages.filter(F.col("message_id").isNotNull()).select(
        "message_id", "sent_at", "role", *parsed_cols
    )
    lines = F.col("lines")
    all_passages = let(
        passages(lines),
        lambda base: F.concat(
            base, _short_turn_passages(lines, base, min_quoted_chars)
        ),
    )
    output_cols = {
        "text": strip_quoted_lines(lines),
        "passages": all_passages,
        "place": F.monotonically_increasing_id(),
    }
    return parsed.withColumns(output_cols).drop("lines")


def _deduplicate_messages(parsed: DataFrame) -> DataFrame:
    """Keep one row per `message_id`. Duplicates are found on narrow columns, so text is not shuffled if they are few."""
    first_row_id = F.min(F.struct("sent_at", "role", "text_hash", "place"))[
        "place"
    ].alias("first")
    versions = parsed.groupBy("message_id").agg(
        first_row_id, F.count("*").alias("versions")
    )
    duplicates = broadcast_if_small(
        versions.filter(F.col("versions") > 1).drop("versions")
    )
    return lookup_join(parsed, duplicates, ["message_id"]).filter(
        F.col("place") == F.coalesce("first", "place")
    )


def _find_parents(messages: DataFrame, min_quoted_chars: int) -> DataFrame:
    """Return `message` (a struct of `sent_at` and `message_id`) and `parent_id` for each reply."""
    quotes = _with_origin(
        messages.select("sent_at", "message_id", F.inline("passages"))
    )
    by_origin = quotes.groupBy(
        "sent_at", "message_id", "level", "origin_sent_at", "origin_id"
    )
    candidates = by_origin.agg(F.sum("chars").alias("chars")).filter(
        F.col("chars") >= min_quoted_chars
    )
    best_match = F.max(
        F.struct(-F.col("level"), "chars", "origin_sent_at", "origin_id")
    )["origin_id"]
    return candidates.groupBy(F.struct("sent_at", "message_id").alias("message")).agg(
        best_match.alias("parent_id")
    )


def _with_origin(message_passages: DataFrame) -> DataFrame:
    """Return each quoted passage with the time and id of its origin, the latest earlier message with it at level 0.

    This is an as-of join of quoted to unquoted passages. The key can be skewed: a greeting may appear in a third of all
    messages, even at one timestamp. The join therefore uses a running maximum, which splits hot keys into blocks.
    """
    # Quotes sort first within a message, so a message is never its own origin.
    flagged = message_passages.withColumn("own", F.col("level") == 0)
    origin = F.when(F.col("own"), F.struct("sent_at", "message_id"))
    matched = with_running_aggregates(
        flagged,
        ["passage"],
        ["sent_at", "message_id", "own"],
        maxima={"origin": origin},
    )
    quotes = matched.filter(~F.col("own") & F.col("origin").isNotNull())
    return quotes.withColumns(
        {
            "origin_sent_at": F.col("origin.sent_at"),
            "origin_id": F.col("origin.message_id"),
        }
    )


def _resolve_reply_chains(edges: DataFrame) -> DataFrame:
    """Resolve chains of `message_id` and `parent_id` to each message's root (`head`) and depth (`turn`).

    Uses pointer jumping, which doubles the distance covered on each iteration. Only unresolved pointers are followed,
    and no two of them point to the same message.
    """
    pointers = edges.select(
        "message_id",
        F.col("parent_id").alias("head"),
        F.lit(1).cast("long").alias("turn"),
    )
    pointers = materialize(pointers.withColumn("done", F.lit(False)))
    while pointers.filter(~F.col("done")).count():
        next_hops = pointers.select(
            F.col("message_id").alias("head"),
            F.struct("head", "turn", "done").alias("next"),
        )
        joined = pointers.filter(~F.col("done")).join(next_hops, "head", "left")
        updated = joined.select(
            "message_id",
            F.coalesce("next.head", "head").alias("head"),
            (F.col("turn") + F.coalesce("next.turn", F.lit(0))).alias("turn"),
            F.coalesce("next.done", F.lit(True)).alias("done"),
        )
        pointers = materialize(
            pointers.filter("done").unionByName(updated).repartition("message_id")
        )
    return pointers.drop("done")
