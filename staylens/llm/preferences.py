"""Format chosen/rejected conversation pairs for preference training.

The shared prefix of the two conversations is rendered once, as the prompt. The remaining turns on
each side form its completion, with a loss mask that selects the assistant's content tokens and
end-of-turn token. The output format is ChatML.
"""

import base64
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, expr, isnull, lit, size, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.operators.joins import join_lookup
from staylens.operators.ranking import number_rows
from staylens.sources import files
from staylens.sources.store import stage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Pre-tokenisation regex used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
TRAINED_ROLES = ("assistant",)
UNKNOWN_ROLE = "unknown"
# Maximum turns per side in one row, so a whole conversation never has to fit in a single task.
TURNS_PER_PART = 1024

RENDERED = (
    "prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<boolean>"
)


def split_at_divergence(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the ``prompt``, ``chosen`` and ``rejected`` turns per ``conv_id`` and ``part``.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``. Turn numbers are only used for
    ordering; turns are compared by role and text. Each pair produces one row (part 0) unless a side
    exceeds ``TURNS_PER_PART`` turns, in which case its parts must be concatenated column by column.

    Rows with a null ``conv_id`` and duplicate rows are dropped. Ties on turn number are broken by
    role and text, and null turn numbers sort last. Null roles become 'unknown' and null texts become
    empty. Identical conversations go entirely into the prompt; a missing conversation has no turns.
    Texts are never truncated, other columns are ignored, and empty inputs produce no rows.
    """
    turns = _turns(chosen, is_chosen=True).union(_turns(rejected, is_chosen=False))
    return _split_and_compare_pairs(turns).selectExpr(
        "conv_id",
        "part",
        "slice(chosen, 1, shared) AS prompt",
        "slice(chosen, shared + 1, size(chosen)) AS chosen",
        "slice(rejected, shared + 1, size(rejected)) AS rejected",
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    vocabulary_file: str,
    trained_roles: Sequence[str] = TRAINED_ROLES,
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Render ``split_at_divergence`` rows as text and token ids, with a loss mask per completion.

    ``vocabulary_file`` holds byte-level BPE ranks in tiktoken's format. The two turn markers get
    the next unused ids; literal markers inside a text are encoded as ordinary text. ``prompt_turns``
    counts the shared turns, and a row is ``trainable`` if both completions contain a trained role.
    """
    parts = split_at_divergence(chosen, rejected)
    has_trained_role = [
        exists(side, lambda turn: turn.role.isin(list(trained_roles)))
        for side in ("chosen", "rejected")
    ]
    parts = parts.withColumns(
        {
            "prompt_turns": size("prompt"),
            "trainable": has_trained_role[0] & has_trained_role[1],
        }
    )
    passthrough_schema = parts.drop("prompt", "chosen", "rejected").schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(RENDERED)]
    ).toNullable()
    template_factory = partial(
        ChatTemplate,
        files.read_bytes(parts.sparkSession, vocabulary_file),
        trained_roles,
        split_pattern,
    )
    arrow_schema = to_arrow_schema(schema)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = template_factory()
        for batch in batches:
            for chunk in pa.table(batch).to_batches(max_chunksize=256):
                rows = [template.pair(row) for row in chunk.to_pylist()]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return parts.mapInArrow(render_batches, schema)


class ChatTemplate:
    """Renders turns as ChatML text with matching token ids and loss mask."""

    def __init__(
        self, vocabulary: bytes, trained_roles: Sequence[str], split_pattern: str
    ):
        lines = map(bytes.split, vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._start = max(ranks.values()) + 1
        self._end = max(ranks.values()) + 2
        self._trained_roles = trained_roles
        self._encode = tiktoken.Encoding(
            "chat", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def pair(self, row: dict) -> dict:
        """Render the three turn lists of a ``split_at_divergence`` row in place and return it."""
        for column in ("prompt", "chosen", "rejected"):
            row[column], row[f"{column}_ids"], row[f"{column}_mask"] = self._turns(
                row[column]
            )
        return row

    def _turns(self, turns: list[dict]) -> tuple[str, np.ndarray, np.ndarray]:
        lines = []
        ids = []
        mask = []
        separator = self._encode("\n")
        for role, text in map(dict.values, turns):
            header = [self._start, *self._encode(f"{role}\n")]
            body = [*self._encode(text), self._end]
            lines.append(f"{TURN_START}{role}\n{text}{TURN_END}\n")
            ids += header + body + separator
            is_trained = role in self._trained_roles
            mask += (
                [False] * len(header)
                + [is_trained] * len(body)
                + [False] * len(separator)
            )
        return "".join(lines), np.array(ids, np.int32), np.array(mask, bool)


def _turns(conversations: DataFrame, is_chosen: bool) -> DataFrame:
    return conversations.where("conv_id IS NOT NULL").select(
        "conv_id",
        lit(is_chosen).alias("is_chosen"),
        struct(
            isnull("turn").alias("unnumbered"),
            "turn",
            struct(
                coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
                coalesce("text", lit("")).alias("text"),
            ).alias("said"),
        ).alias("numbered"),
    )


def _split_and_compare_pairs(turns: DataFrame) -> DataFrame:
    """Find each pair's shared prefix, using turn counts to detect the few multi-part pairs."""
    long_sides = (
        turns.groupBy("conv_id", "is_chosen").count().where(f"count > {TURNS_PER_PART}")
    )
    long_pairs = stage(long_sides.selectExpr("conv_id", "true AS is_long").distinct())
    turns = turns.withColumn("part", lit(0).cast("long"))
    if long_pairs.isEmpty():
        return _find_shared_prefix(turns)
    flagged = join_lookup(turns, long_pairs, "conv_id", "numbered")
    long_parts = _compare_long_pairs(
        flagged.where("is_long").select("conv_id", "is_chosen", "numbered")
    )
    return _find_shared_prefix(flagged.where("is_long IS NULL")).unionByName(long_parts)


def _compare_long_pairs(turns: DataFrame) -> DataFrame:
    """Split by distributed rank and compare each part; parts after the divergence share no turns."""
    ranked = number_rows(
        stage(turns.distinct()), ["numbered"], "place", ["conv_id", "is_chosen"]
    )
    parts = stage(
        _find_shared_prefix(
            ranked.selectExpr("*", f"(place - 1) DIV {TURNS_PER_PART} AS part")
        )
    )
    divergent_parts = parts.where("shared < greatest(size(chosen), size(rejected))")
    first_divergence = stage(
        divergent_parts.groupBy("conv_id").agg(F.min("part").alias("fork"))
    )
    return (
        join_lookup(parts, first_divergence, "conv_id", "part")
        .withColumn("shared", expr("if(part > fork, 0, shared)"))
        .drop("fork")
    )


def _find_shared_prefix(turns: DataFrame) -> DataFrame:
    """Collect both sides' sorted turns per part, with their common prefix length as ``shared``."""
    first_mismatch = (
        "array_position(zip_with(chosen, rejected, (a, b) -> a <=> b), false)"
    )
    return (
        turns.groupBy("conv_id", "part")
        .agg(
            expr(
                "sort_array(collect_set(numbered) FILTER (WHERE is_chosen)).said AS chosen"
            ),
            expr(
                "sort_array(collect_set(numbered) FILTER (WHERE !is_chosen)).said AS rejected"
            ),
        )
        .selectExpr(
            "*",
            f"int(coalesce(nullif({first_mismatch}, 0) - 1, size(chosen))) AS shared",
        )
    )
