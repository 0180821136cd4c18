"""Digests of formatted conversations, used to validate training sequences against their source."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from wardlink.llm.batches import arrow_schema, to_record_batches
from wardlink.llm.chat_trees import format_trees, read_trees
from wardlink.sources.scratch import written_out
from wardlink.sources.store import TableStore

SEQUENCES_TABLE = "training_sequences"

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
_ROW_BYTES = 200


def compute_round_trip_digests(
    turns: DataFrame, ranks: dict[bytes, int], target: str | None = None
) -> DataFrame:
    """Encode conversations as training sequences, decode them, and hash the decoded result.

    If `target` is set, the sequences are written to its "training_sequences" table and read back
    from there. Otherwise this is a dry run that validates the template and vocabulary.
    """
    trees = format_trees(turns, ranks)
    if target is not None:
        store = TableStore(turns.sparkSession, target)
        store.replace(SEQUENCES_TABLE, trees)
        trees = store.read(SEQUENCES_TABLE)
    return digest_conversations(read_trees(trees, ranks))


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Aggregate the parts returned by `read_trees` into one digest row per conversation.

    `turns_sha256` hashes the role and text of all `n_turns` turns, each followed by a newline.
    `loss_sha256` hashes the `loss_chars` code points in the loss mask, and `formatted_chars`
    counts the code points of the formatted text. A null `conv_id` is treated as a regular
    conversation. Other columns are ignored, and empty input produces empty output.

    Partial SHA-256 digests cannot be merged, so the texts of a multi-part conversation are shuffled
    to a single task and streamed one batch at a time. Single-part conversations are not shuffled.
    """
    turns_text_sql = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    part_digests = written_out(
        parts.selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            f"sha2({turns_text_sql}, 256) AS turns_sha256",
            "bigint(length(loss_text)) AS loss_chars",
            "sha2(loss_text, 256) AS loss_sha256",
            "bigint(length(formatted)) AS formatted_chars",
            "part",
            f"if(parts > 1, array({turns_text_sql}, loss_text), NULL) AS texts",
        )
    )
    single_part = part_digests.filter("texts IS NULL").drop("part", "texts")
    multi_part = part_digests.filter("texts IS NOT NULL").repartition("conv_id")
    schema = arrow_schema(single_part.schema.toDDL())
    return single_part.union(
        multi_part.sortWithinPartitions("conv_id", "part").mapInArrow(
            lambda batches: to_record_batches(_digest_parts(batches), schema),
            single_part.schema,
        )
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        counts = dict.fromkeys(_COUNT_COLUMNS, 0)
        hashers = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
        for part in parts:
            for name in counts:
                counts[name] += part[name]
            for hasher, text in zip(hashers.values(), part["texts"]):
                hasher.update(text.encode())
        hex_digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield {"conv_id": conv_id, **counts, **hex_digests}, _ROW_BYTES
