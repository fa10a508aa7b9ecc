"""Conversation threading based on quoted text, as found in mailing lists and forums."""

import re
from collections.abc import Iterator
from itertools import groupby, zip_longest
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import iter_text_slices
from ledgerloom.llm.frames import stage_and_release
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import aggregate_preceding
from ledgerloom.sources.scratch import persist_as_table, scratch_scope, stage

_QUOTE_MARKS = re.compile(r"(?:[ \t]*+>)*+")
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b.{0,80}:\s*$")
_PASSAGE_END = re.compile(r"[.!?]\s|[。！？]|\n\s*\n")
_NOT_ALPHANUMERIC = re.compile(r"[\W_]+")
_PASSAGE_TYPE = pa.struct(
    [("level", pa.int32()), ("digest", pa.int64()), ("share", pa.float32())]
)


def parse_quotes(text: str) -> list[tuple[int, str]]:
    """Split a message into (quote level, text) blocks: level 0 is unquoted, 1 follows `>`, 2 follows `> >`, and so on.

    An attribution line such as "On Monday, Sam wrote:" is dropped if a deeper quote follows it.
    """
    lines = []
    for line in text.replace("\r\n", "\n").split("\n"):
        prefix = _QUOTE_MARKS.match(line).group()
        lines.append((prefix.count(">"), line[len(prefix) :]))
    blocks = [
        (level, "\n".join(line for _, line in group).rstrip())
        for level, group in groupby(lines, itemgetter(0))
    ]
    parsed = []
    for (level, block), (next_level, _) in zip_longest(
        blocks, blocks[1:], fillvalue=(0, "")
    ):
        body, _, last_line = block.rpartition("\n")
        block = body if next_level > level and _ATTRIBUTION.search(last_line) else block
        if block.strip():
            parsed.append((level, block.rstrip().lstrip("\n")))
    return parsed


def _fingerprint_passages(
    blocks: list[tuple[int, str]],
) -> Iterator[tuple[int, int, float]]:
    """Yield (quote level, hash, fraction of that level's text) for each distinct sentence.

    Sentences are case-folded and reduced to letters and digits, so line wrapping does not affect the hash.
    """
    for level, level_blocks in groupby(sorted(blocks), itemgetter(0)):
        sentences = {
            sentence
            for _, block in level_blocks
            for sentence in _PASSAGE_END.split(block.casefold())
        }
        normalized = {
            _NOT_ALPHANUMERIC.sub("", sentence).encode() for sentence in sentences
        } - {b""}
        total_bytes = sum(map(len, normalized))
        for sentence in sorted(normalized):
            yield level, xxhash.xxh3_64_intdigest(sentence) - 2**63, len(
                sentence
            ) / total_bytes


@scratch_scope()
def rebuild_conversations(messages: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Thread messages (`message_id`, `sent`, `role`, `text`) by their quoted text, and strip the quotes.

    Returns one row per message: `conversation_id` (the root message id), 0-based `turn`, `message_id`, `parent_id`,
    `depth`, `role` and unquoted `text`. Turns are ordered by `sent`, so a reply always follows its parent.

    Each quoted sentence is matched to the latest earlier message that contains it unquoted. The parent is the message
    matching the largest fraction of the shallowest quote level, which must be at least `min_share`. If none
    qualifies, for example because the original is missing, matching falls back to successively deeper levels.

    Ties on `sent` are broken by message_id, and null `sent` sorts first. Ties between parents go to the latest message.
    Null, empty or fully quoted text produces an empty turn, and long text is never truncated. Null roles are
    preserved. Rows are deduplicated by message_id, keeping the earliest, and rows with a null id are dropped.
    Empty input returns an empty result. Other columns are ignored.
    """
    result_type = pa.struct(
        [("text", pa.string()), ("passages", pa.list_(_PASSAGE_TYPE))]
    )

    @F.arrow_udf(
        "text string, passages array<struct<level: int, digest: long, share: float>>"
    )
    def parse_messages(texts: pa.Array) -> pa.Array:
        def parse_message(text: str | None) -> tuple[str, list]:
            blocks = parse_quotes(text or "")
            return "\n\n".join(block for level, block in blocks if level == 0), list(
                _fingerprint_passages(blocks)
            )

        return pa.concat_arrays(
            [
                pa.array(map(parse_message, texts[row_slice].to_pylist()), result_type)
                for row_slice in iter_text_slices(texts)
            ]
        )

    dedup_window = Window.partitionBy("message_id").orderBy(
        "sent", "role", "text", "passages"
    )
    parsed_df = stage_and_release(
        messages.filter(F.col("message_id").isNotNull())
        .select("message_id", "sent", "role", parse_messages("text").alias("parsed"))
        .select("message_id", "sent", "role", "parsed.*")
        .withColumn("place", F.row_number().over(dedup_window))
        .filter(F.col("place") == 1)
        .withColumn("place", F.struct("sent", "message_id")),
        "messages",
    )
    threads_df = stage(
        parsed_df.select("message_id", "place")
        .join(
            _find_thread_roots(_find_parents(parsed_df, min_share)),
            "message_id",
            "left",
        )
        .withColumn("conversation_id", F.coalesce("ancestor", "message_id")),
        "threads",
    )
    turns_df = aggregate_preceding(
        threads_df, ["conversation_id"], ["place"], sums={"turn": F.lit(1)}
    )
    conversations_df = turns_df.join(
        parsed_df.select("message_id", "role", "text"), "message_id"
    ).select(
        "conversation_id",
        "turn",
        "message_id",
        "parent_id",
        F.zeroifnull("depth").alias("depth"),
        "role",
        "text",
    )
    return persist_as_table(conversations_df, "conversations")


def _find_parents(parsed_df: DataFrame, min_share: float) -> DataFrame:
    """Return the `parent_id` of each reply.

    Quotes are matched to originals with an as-of join: a running maximum over each sentence's range-partitioned occurrences.
    This avoids join explosion and task skew when a sentence appears in millions of messages.
    """
    occurrences_df = parsed_df.select("place", F.inline("passages"))
    is_unquoted = F.col("level") == 0
    matched_df = aggregate_preceding(
        occurrences_df,
        ["digest"],
        ["place", F.desc("level")],
        maxima={"original": F.when(is_unquoted, F.col("place"))},
    )
    best_parent_id = F.max(F.struct(-F.col("level"), "share", "original"))["original"][
        "message_id"
    ]
    return (
        matched_df.filter(~is_unquoted & F.col("original").isNotNull())
        .groupBy("place.message_id", "level", "original")
        .agg(F.sum("share").alias("share"))
        .filter(F.col("share") >= min_share)
        .groupBy("message_id")
        .agg(best_parent_id.alias("parent_id"))
    )


def _find_thread_roots(parents_df: DataFrame) -> DataFrame:
    """Add each reply's root `ancestor` and `depth` by pointer jumping, which doubles the distance covered per iteration."""
    paths_df = parents_df.withColumns(
        {"ancestor": F.col("parent_id"), "depth": F.lit(1).cast("long")}
    )
    paths_df = stage_and_release(paths_df, "paths")
    max_hops = 1
    while not paths_df.filter(F.col("depth") == max_hops).isEmpty():
        ancestors_df = paths_df.select("message_id", "ancestor", "depth").toDF(
            "ancestor", "further", "steps"
        )
        updates = {
            "ancestor": F.coalesce("further", "ancestor"),
            "depth": F.col("depth") + F.zeroifnull("steps"),
        }
        paths_df = stage(
            lookup_join(paths_df, ancestors_df, ["ancestor"])
            .withColumns(updates)
            .drop("further", "steps"),
            "paths",
        )
        max_hops *= 2
    return paths_df
