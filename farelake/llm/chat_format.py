"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.llm.batches import to_valid_text
from farelake.sources.storage import broadcast_if_small, materialize_with_metrics

SECTION_RECORDS = 4096

_ROWS_PER_BATCH = 1000

# Special tokens of other common tokenizers, which downstream tools might interpret.
_RESERVED_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `start`, role, `separator`, text and `end`.

    These markers and the `reserved` tokens are escaped in roles and text to prevent turn injection:
    a backslash is inserted after their first character, and literal backslashes are doubled.
    The loss mask covers the text of turns whose role is in `trained_roles`.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: Sequence[str] = _RESERVED_TOKENS
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens that need escaping."""
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control tokens and backslashes in `text`."""
        token_pattern = "|".join(map(re.escape, self.controls))
        first_chars = "".join(re.escape(token[0]) for token in self.controls)
        return F.regexp_replace(
            text, rf"(?=[\\{first_chars}])(?=\\|{token_pattern})(?s:.)", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _section(section_records: int) -> Column:
    return F.expr(f"bigint(position) div {section_records:d}").alias("section")


def format_conversations(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_records: int = SECTION_RECORDS,
    part_chars: int = 1 << 18,
) -> DataFrame:
    """Render conversations from rows with `conv_id`, an integer `position` and an array of `turns`.

    Returns `conv_id`, `section`, `part`, `formatted` and `loss_spans`, which holds the zero-based
    `start` and `end` code point offsets of each trained text. A typical conversation yields one row.
    Very large ones are split losslessly at turn boundaries: first into sections of `section_records`
    positions, rendered in parallel, then into parts of about `part_chars` characters.

    Rows are ordered by position, nulls last, with ties broken by role and text. Duplicate rows
    produce duplicate turns. A null role or text becomes an empty string, all null IDs form one
    conversation, and rows without turns are dropped. Empty input returns no rows.
    """
    role = F.col("role")
    position = F.col("position").cast("long")
    header = F.concat(
        F.lit(template.start), template.escape(role), F.lit(template.separator)
    )
    multi_turn_hash = F.when(F.size("turns") > 1, F.xxhash64("turns"))
    content_cols = (
        to_valid_text(f"col.{name}").alias(name) for name in ("role", "text")
    )
    # A non-outer explode would add a filter on `turns`, making Spark evaluate the column twice.
    turns_df = (
        records_df.select("conv_id", position, multi_turn_hash.alias("record"), "turns")
        .select("conv_id", "position", "record", F.posexplode_outer("turns"))
        .where(F.col("pos").isNotNull())
        .select(
            "conv_id",
            _section(section_records),
            "position",
            "record",
            "pos",
            *content_cols,
        )
        .repartition("conv_id", "section")
    )
    rendered_df = turns_df.select(
        "conv_id",
        "section",
        F.struct(position.isNull(), position, "record", "pos", role).alias("order"),
        header.alias("head"),
        template.escape(F.col("text")).alias("body"),
        role.isin(*template.trained_roles).alias("is_trained"),
    ).withColumn("size", F.length("head") + F.length("body") + len(template.end))

    section_window = Window.partitionBy("conv_id", "section").orderBy("order", "body")
    cumulative_size = F.sum("size").over(
        section_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.col("offset") + F.length("head")
    span = F.struct(start.alias("start"), (start + F.length("body")).alias("end"))
    turn = F.struct(
        "offset", F.concat("head", "body", F.lit(template.end)).alias("text")
    )

    def to_part_offsets(loss_span: Column) -> Column:
        return F.struct(
            *(
                (loss_span[name] - F.col("offset")).alias(name)
                for name in ("start", "end")
            )
        )

    return (
        rendered_df.withColumn("offset", cumulative_size - F.col("size"))
        .groupBy(
            "conv_id", "section", F.expr(f"offset div {part_chars:d}").alias("part")
        )
        .agg(
            F.array_join(F.sort_array(F.collect_list(turn))["text"], "").alias(
                "formatted"
            ),
            F.sort_array(F.collect_list(F.when(F.col("is_trained"), span))).alias(
                "loss_spans"
            ),
            F.min("offset").alias("offset"),
        )
        .withColumn("loss_spans", F.transform("loss_spans", to_part_offsets))
        .drop("offset")
    )


def parse_formatted(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add `turns`, parsed from `formatted`, and `loss_text`, the text covered by the loss mask."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            F.split_part(turn, F.lit(template.separator), F.lit(n)) for n in (1, 2)
        )
        role = template.unescape(F.substr(role, F.lit(len(template.start) + 1)))
        return F.struct(role.alias("role"), template.unescape(text).alias("text"))

    def extract_span_text(span: Column) -> Column:
        start = span["start"] + 1
        length = span["end"] - span["start"]
        return template.unescape(
            F.substr("formatted", start.cast("int"), length.cast("int"))
        )

    rendered_turns = F.array_remove(F.split("formatted", re.escape(template.end)), "")
    loss_text = F.array_join(F.transform("loss_spans", extract_span_text), "")
    return formatted_df.withColumns(
        {"turns": F.transform(rendered_turns, parse_turn), "loss_text": loss_text}
    )


def _digest_conversation(conv_id: object, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    stats = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(
            "".join(map("{role}\n{text}\n".format_map, part["turns"])).encode()
        )
        loss_hash.update(part["loss_text"].encode())
        stats["n_turns"] += len(part["turns"])
        stats["loss_chars"] += len(part["loss_text"])
        stats["formatted_chars"] += part["size"]
    return stats | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _digest_within_partitions(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute conversation digests. All parts of a conversation must be in the same partition."""
    schema = StructType.fromDDL(
        f"conv_id {formatted_df.select('conv_id').dtypes[0][1]}, n_turns long, turns_sha256 string,"
        " loss_chars long, loss_sha256 string, formatted_chars long"
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        digests = (
            _digest_conversation(*group)
            for group in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sort_cols = "conv_id", F.col("section").asc_nulls_last(), "part"
    parsed_df = parse_formatted(formatted_df.sortWithinPartitions(*sort_cols), template)
    parts_df = parsed_df.select(
        "conv_id", "turns", "loss_text", F.length("formatted").alias("size")
    )
    return parts_df.mapInArrow(digest_partition, schema)


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute sizes and SHA-256 digests of each parsed conversation to validate against the source.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_sha256` covers
    the unescaped text in the loss mask. Parts are hashed incrementally to bound memory use.
    """
    return _digest_within_partitions(formatted_df.repartition("conv_id"), template)


def format_and_digest(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_records: int = SECTION_RECORDS,
) -> DataFrame:
    """Compute the `conversation_digests` of `format_conversations`, shuffling most text only once.

    Single-section conversations are rendered and parsed in the same task. Multi-section ones,
    identified from IDs and positions alone, are rendered in parallel and then repartitioned by ID.
    """
    sections_df = records_df.select(
        F.col("conv_id").alias("split_id"), _section(section_records)
    )
    section_counts_df = sections_df.distinct().groupBy("split_id").count()
    split_ids_df, metrics = materialize_with_metrics(
        section_counts_df.where("count > 1").drop("count")
    )

    def format_subset(join_type: str) -> DataFrame:
        subset_df = records_df.select("conv_id", "position", "turns").join(
            broadcast_if_small(split_ids_df, metrics["count"]),
            F.expr("conv_id <=> split_id"),
            join_type,
        )
        return format_conversations(subset_df, template, section_records)

    # The rows are already partitioned by these keys, so Spark skips the shuffle.
    digests_df = _digest_within_partitions(
        format_subset("left_anti").repartition("conv_id", "section"), template
    )
    if not metrics["count"]:
        return digests_df
    return digests_df.union(conversation_digests(format_subset("left_semi"), template))
