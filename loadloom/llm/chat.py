"""Render conversations with a chat template and compute the spans that contribute to the training loss."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.llm.arrays import (
    binary_column,
    list_column,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_byte_buffer,
    find_runs,
    struct_column,
)
from loadloom.llm.shards import (
    Columns,
    parse_arrow_schema,
    to_record_batch,
    get_shard_bytes,
)

_RENDERED_SCHEMA = "formatted string, loss_spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that open and close the turns of each role.

    Any other role is rendered as ``other[0] + role + other[1] + text + other[2]``. Control strings must have at least
    two characters, contain no backslash, and not overlap one another.
    """

    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    trained_roles: tuple[str, ...] = ("assistant",)

    def escape(self, texts: pa.Array) -> pa.Array:
        """Insert a backslash after the first character of every control string, including already escaped ones.

        The result contains no control strings, and other text is unchanged. Reversed by :meth:`unescape`.
        """
        for first_char, suffixes in self._control_patterns():
            texts = pc.replace_substring_regex(
                texts, rf"({first_char})(\\*(?:{suffixes}))", r"\1\\\2"
            )
        return texts

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape` to restore the original text."""
        for first_char, suffixes in self._control_patterns() if "\\" in text else ():
            text = re.sub(rf"({first_char})\\(\\*(?:{suffixes}))", r"\1\2", text)
        return text

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a rendered conversation, yielding the role and original text of each turn."""
        pos = 0

        def read_until(delimiter: str) -> str:
            nonlocal pos
            start, end = pos, formatted.index(delimiter, pos)
            pos = end + len(delimiter)
            return self.unescape(formatted[start:end])

        while pos < len(formatted):
            role = next(
                (
                    role
                    for role, (opening, _) in self.roles.items()
                    if formatted.startswith(opening, pos)
                ),
                None,
            )
            opening, *_, closing = self.roles.get(role, self.other)
            if read_until(opening):
                raise ValueError(f"Text outside of any turn before character {pos}")
            yield read_until(self.other[1]) if role is None else role, read_until(
                closing
            )

    def _control_patterns(self) -> list[tuple[str, str]]:
        controls = sorted(
            {
                *self.other,
                *(control for pair in self.roles.values() for control in pair),
            }
        )
        return [
            (
                re.escape(first_char),
                "|".join(
                    re.escape(control[1:])
                    for control in controls
                    if control[0] == first_char
                ),
            )
            for first_char in sorted({control[0] for control in controls})
        ]


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as ``conv_id, part, formatted, loss_spans``.

    ``loss_spans`` are the half-open UTF-8 byte ranges covering the text of the template's trained roles.

    Each conversation produces one row unless its turn numbers reach or its row count exceeds ``turns_per_part``.
    Longer ones are rendered in parts across tasks; concatenate them in ``part`` order to get the full conversation.
    Input that is already partitioned by ``conv_id`` is not shuffled again.

    A null role or text is treated as empty. Turns are ordered by number (nulls last), then by role and text, and
    duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty
    input produces empty output.
    """
    turn_bucket = F.coalesce(
        F.floor(F.col("turn") / turns_per_part), F.lit(np.iinfo(np.int64).max)
    )
    content_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    row_index = (
        F.row_number().over(
            Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
        )
        - 1
    )
    parts_df = (
        turns_df.select("conv_id", turn_bucket.alias("stretch"), "turn", *content_cols)
        .withColumn("place", row_index)
        .groupBy(
            "conv_id",
            "stretch",
            F.floor(F.col("place") / turns_per_part).alias("overflow"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "turns"
            ),
            F.sum(
                F.octet_length("role")
                + F.octet_length("text")
                + len("".join(template.other))
            ).alias("bytes"),
        )
        .select(
            "conv_id", F.struct("stretch", "overflow").alias("part"), "turns", "bytes"
        )
    )
    schema = f"conv_id {dict(parts_df.dtypes)['conv_id']}, part struct<stretch: long, overflow: long>, {_RENDERED_SCHEMA}"
    arrow_schema = parse_arrow_schema(schema)
    shard_bytes = get_shard_bytes(turns_df.sparkSession)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in zip(
                *find_runs(
                    lengths_to_offsets(batch["bytes"].to_numpy())[:-1] // shard_bytes
                )
            ):
                shard = batch.slice(start, length)
                yield to_record_batch(
                    [
                        shard["conv_id"],
                        shard["part"],
                        *_render_conversations(shard["turns"], template),
                    ],
                    arrow_schema,
                )

    return parts_df.mapInArrow(render_batches, schema)


def _render_conversations(
    conversations: pa.ListArray, template: ChatTemplate
) -> Columns:
    """Scatter the five segments of every turn into one buffer: opening, role name, separator, text and closing."""
    turns = conversations.flatten()
    turn_counts = conversations.value_lengths().to_numpy()
    roles = turns.field("role")
    role_indices = pc.index_in(roles, pa.array(list(template.roles), roles.type))
    delimiters = [
        *((opening, "", closing) for opening, closing in template.roles.values()),
        template.other,
    ]
    openings, separators, closings = (
        pa.array(values).take(role_indices.fill_null(len(delimiters) - 1))
        for values in zip(*delimiters)
    )
    role_names = template.escape(pc.if_else(role_indices.is_null(), roles, ""))
    segment_buffers = [
        to_byte_buffer(column)
        for column in (
            openings,
            role_names,
            separators,
            template.escape(turns.field("text")),
            closings,
        )
    ]

    lengths = np.column_stack([np.diff(offsets) for _, offsets in segment_buffers])
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)
    buffer = pa.allocate_buffer(offsets[-1])
    output_bytes = np.frombuffer(buffer, np.uint8)
    for segment, (data, _) in enumerate(segment_buffers):
        output_bytes[concat_ranges(starts[:, segment], lengths[:, segment])] = data

    loss_mask = pc.is_in(roles, pa.array(template.trained_roles, roles.type)).to_numpy(
        zero_copy_only=False
    )
    row_offsets = offsets[lengths_to_offsets(turn_counts) * len(segment_buffers)]
    row_indices = segment_ids(turn_counts)[loss_mask]
    loss_spans = struct_column(
        start=starts[loss_mask, -2] - row_offsets[row_indices],
        end=starts[loss_mask, -1] - row_offsets[row_indices],
    )
    return binary_column(buffer, row_offsets), list_column(
        row_indices, len(turn_counts), loss_spans
    )
