"""Pack conversations into prefix trees so that shared prefixes are stored and trained on once.

Sorting conversations by their turns yields the leaves of the prefix tree in depth-first order. The
sorted list is split into equal-sized shards, so even a very common prefix cannot cause task skew.
Each conversation then adds only the turns after the prefix it shares with the previous one.
A conversation with very many turns gets its own tree, split into parts that are encoded in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.llm.batches import (
    arrow_schema,
    to_record_batches,
    limit_arrow_batch_size,
    concat_ranges,
)
from wardlink.llm.chat_template import ChatTemplate, TurnCodec
from wardlink.operators.groups import aggregate
from wardlink.operators.joins import lookup_join, lookup_join_counted
from wardlink.operators.numbering import number_rows
from wardlink.sources.scratch import working_tables, written_out

SHARD_CONVERSATIONS = 512

_TREE_SCHEMA = """tree_id bigint, offset bigint,
    token_ids array<int>, position_ids array<bigint>, loss_weights array<int>,
    nodes array<struct<start long, stop long, ancestors array<struct<start long, stop long>>>>,
    leaves array<struct<conv_id {id}, part bigint, parts bigint, node int>>"""

_CONVERSATION_SCHEMA = """conv_id {id}, part bigint, parts bigint, formatted string, loss_text string,
    turns array<struct<role string, text string>>"""

Turn = tuple[str, str]


def format_trees(
    turns: DataFrame,
    ranks: dict[bytes, int],
    template: ChatTemplate = ChatTemplate(),
    max_tokens: int = 8192,
    max_turns: int = 1024,
) -> DataFrame:
    """Pack rows of `conv_id`, `turn`, `role` and `text` into training sequences, one per row.

    `token_ids` contains each node (turn) once, in depth-first order. `position_ids` are relative to
    the start of the token's conversations. `loss_weights` is 0 outside the loss mask, and otherwise
    the number of conversations sharing the token. Each entry in `nodes` has a `start`, a `stop` and
    the intervals of its `ancestors`: a token attends to those and causally to its own node.
    `leaves` maps each conversation to its last node. The output is independent of partitioning.

    A sequence has at most `max_tokens` tokens unless a single conversation is longer; nothing is
    truncated. A conversation with more than `max_turns` turns is split into `parts` of that many
    turns, stored as rows with the same `tree_id`. Each zero-based `part` starts at its `offset` in
    the sequence. Positions and intervals refer to the full sequence, so `max_turns` does not affect
    the model input.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    if max_turns < 1:
        raise ValueError("A part needs at least one turn.")
    spark = turns.sparkSession
    limit_arrow_batch_size(spark)
    schema_ddl = _TREE_SCHEMA.format(id=turns.schema["conv_id"].dataType.simpleString())
    schema = arrow_schema(schema_ddl)
    broadcast_ranks = spark.sparkContext.broadcast(ranks)
    turns = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "struct(turn IS NULL AS unknown, turn) AS place",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    single_part, parts = _split_by_length(turns, max_turns)
    path_sql = "sort_array(collect_list((place, xxhash64(role, text) AS turn))).turn"
    with working_tables(spark) as stage:
        paths = stage(aggregate(single_part, ["conversation"], path=path_sql))
        sort_order = number_rows(paths, ["path", "conversation"], "rank").drop("path")
        ranked = lookup_join(
            single_part, sort_order, ["conversation"], counted_facts=paths.count()
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        codec = None
        for _, shard in groupby(rows, itemgetter("shard")):
            codec = codec or TurnCodec(template, broadcast_ranks.value)
            trees = _build_trees(shard, codec, max_tokens)
            yield from to_record_batches(
                ((tree.as_row(), 12 * len(tree)) for tree in trees), schema
            )

    def pack_shards(rows: DataFrame) -> DataFrame:
        return (
            rows.repartition("shard")
            .sortWithinPartitions("rank", "shard", "place", "role", "text")
            .select("shard", "rank", "conversation", "role", "text")
            .mapInArrow(pack_partition, schema_ddl)
        )

    trees = pack_shards(
        ranked.withColumn("shard", F.expr(f"(rank - 1) div {SHARD_CONVERSATIONS}"))
    )
    return (
        trees
        if parts is None
        else trees.union(_apply_part_offsets(written_out(pack_shards(parts))))
    )


def read_trees(
    trees: DataFrame, ranks: dict[bytes, int], template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each conversation part from the tokens in its row that its last node attends to.

    Returns `conv_id`, `part`, `parts`, the `formatted` text, its `turns` as `role` and `text`, and
    `loss_text` (all text in the loss mask, unescaped). Raises if the position ids of the attended
    tokens, including earlier parts, are not consecutive from 0.
    """
    limit_arrow_batch_size(trees.sparkSession)
    id_type = trees.schema["leaves"].dataType.elementType["conv_id"].dataType
    schema_ddl = _CONVERSATION_SCHEMA.format(id=id_type.simpleString())
    schema = arrow_schema(schema_ddl)
    broadcast_ranks = trees.sparkSession.sparkContext.broadcast(ranks)

    def decode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, int]]:
        codec = None
        for batch in batches:
            codec = codec or TurnCodec(template, broadcast_ranks.value)
            for tree in batch.to_struct_array():
                for row in _decode_conversations(tree, codec, template):
                    yield row, 3 * len(row["formatted"])

    return trees.mapInArrow(
        lambda batches: to_record_batches(decode_partition(batches), schema), schema_ddl
    )


def _split_by_length(
    turns: DataFrame, max_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split turns into single-part and multi-part conversations, adding `part` and `parts`.

    Multi-part turns are numbered with a distributed sort. Each part becomes its own `shard`, and
    the conversation gets a negative `rank` so it cannot collide with any other. The second result
    is None if no conversation exceeds `max_turns`.
    """

    def with_part_key(rows: DataFrame, part: str, parts: str) -> DataFrame:
        key_sql = f"(conversation.conv_id, {part} AS part, {parts} AS parts)"
        return rows.withColumn("conversation", F.expr(key_sql))

    turn_counts = aggregate(turns, ["conversation"], length="count(*)")
    oversized = written_out(turn_counts.filter(f"length > {max_turns:d}"))
    if oversized.isEmpty():
        return with_part_key(turns, "0L", "1L"), None
    single_part, multi_part = (
        lookup_join_counted(turns, oversized, ["conversation"], how)
        for how in ("anti", "semi")
    )
    numbered = number_rows(
        multi_part, ["conversation", "place", "role", "text"], "number"
    )
    extents = aggregate(
        numbered, ["conversation"], first="min(number)", length="count(*)"
    )
    multi_part = lookup_join_counted(numbered, written_out(extents), ["conversation"])
    multi_part = with_part_key(
        multi_part,
        f"(number - first) div {max_turns:d}",
        f"ceil(length / {max_turns:d})",
    )
    parts = multi_part.selectExpr(
        "*", "-first AS rank", "first + conversation.part AS shard"
    )
    return with_part_key(single_part, "0L", "1L"), parts


def _apply_part_offsets(parts: DataFrame) -> DataFrame:
    """Offset each independently packed part by the token count of its tree's preceding parts."""
    parts = parts.drop("offset").selectExpr("*", "leaves[0].part AS part")
    running_total_sql = "sum(tokens) OVER (PARTITION BY tree_id ORDER BY part)"
    offsets = parts.selectExpr(
        "tree_id", "part", "size(token_ids) AS tokens"
    ).selectExpr("tree_id", "part", f"{running_total_sql} - tokens AS offset")
    return lookup_join_counted(
        parts, written_out(offsets), ["tree_id", "part"]
    ).selectExpr(
        "tree_id",
        "offset",
        "token_ids",
        "transform(position_ids, position -> position + offset) AS position_ids",
        "loss_weights",
        """transform(nodes, node -> struct(node.start + offset AS start, node.stop + offset AS stop,
            filter(array((0L AS start, node.start + offset AS stop)), before -> before.stop > 0)
            AS ancestors)) AS nodes""",
        "leaves",
    )


class _Tree:
    """A training sequence built by adding conversations in depth-first order."""

    def __init__(self, tree_id: int) -> None:
        self._id = tree_id
        self._tokens: list[int] = []
        self._nodes: list[dict] = []
        self._leaves: list[dict] = []
        # (turn, node index) pairs of the most recently added conversation.
        self._branch: list[tuple[Turn, int]] = []

    def __len__(self) -> int:
        return len(self._tokens)

    def shared_turns(self, turns: list[Turn]) -> int:
        """Return the length of the prefix that `turns` shares with the current branch."""
        matches = [
            turn == branch_turn for turn, (branch_turn, _) in zip(turns, self._branch)
        ]
        return [*matches, False].index(False)

    def add(
        self, leaf: dict, turns: list[Turn], new: list[tuple[list[int], slice]]
    ) -> None:
        """Add a conversation, where `new` holds the encoded turns after the shared prefix."""
        del self._branch[len(turns) - len(new) :]
        for turn, (tokens, loss_span) in zip(turns[len(self._branch) :], new):
            ancestors = self._intervals()
            prefix_len = sum(stop - start for start, stop in ancestors)
            span = {
                "start": len(self),
                "stop": len(self) + len(tokens),
                "seen": prefix_len,
            }
            self._branch.append((turn, len(self._nodes)))
            self._nodes.append(
                {**span, "ancestors": ancestors, "learned": loss_span, "uses": 0}
            )
            self._tokens += tokens
        for _, node_index in self._branch:
            self._nodes[node_index]["uses"] += 1
        self._leaves.append({**leaf, "node": self._branch[-1][1]})

    def as_row(self) -> dict:
        """Return the finished sequence as an output row."""
        weights = np.zeros(len(self), np.int32)
        for node in self._nodes:
            weights[node["start"] :][node["learned"]] = node["uses"]
        start, stop, prefix_len = np.array(
            [*map(itemgetter("start", "stop", "seen"), self._nodes)]
        ).T
        return {
            "tree_id": self._id,
            "offset": 0,
            "token_ids": np.array(self._tokens, np.int32),
            "position_ids": concat_ranges(prefix_len, stop - start),
            "loss_weights": weights,
            "nodes": self._nodes,
            "leaves": self._leaves,
        }

    def _intervals(self) -> list[tuple[int, int]]:
        """Return the token intervals of the current branch, merging adjacent nodes."""
        if not self._branch:
            return []
        last_node = self._nodes[self._branch[-1][1]]
        ancestors = last_node["ancestors"]
        if ancestors and ancestors[-1][1] == last_node["start"]:
            return [*ancestors[:-1], (ancestors[-1][0], last_node["stop"])]
        return [*ancestors, (last_node["start"], last_node["stop"])]


def _build_trees(
    rows: Iterable[dict], codec: TurnCodec, max_tokens: int
) -> Iterator[_Tree]:
    tree = None
    for (rank, conversation), turn_rows in groupby(
        rows, itemgetter("rank", "conversation")
    ):
        turns = [(row["role"], row["text"]) for row in turn_rows]
        tree = tree or _Tree(rank)
        n_shared = tree.shared_turns(turns)
        new = [codec.encode(*turn) for turn in turns[n_shared:]]
        if (
            len(tree)
            and new
            and len(tree) + sum(len(tokens) for tokens, _ in new) > max_tokens
        ):
            yield tree
            tree, new = (
                _Tree(rank),
                [codec.encode(*turn) for turn in turns[:n_shared]] + new,
            )
        tree.add(conversation, turns, new)
    yield tree


def _decode_conversations(
    tree: pa.StructScalar, codec: TurnCodec, template: ChatTemplate
) -> Iterator[dict]:
    tokens, positions, weights = (
        tree[name].values.to_numpy()
        for name in ("token_ids", "position_ids", "loss_weights")
    )
    nodes = tree["nodes"].values
    offset = tree["offset"].as_py()
    for leaf in tree["leaves"].as_py():
        last_node = nodes[leaf["node"]].as_py()
        spans = [
            (span["start"], span["stop"])
            for span in (*last_node["ancestors"], last_node)
        ]
        indices = np.concatenate(
            [np.arange(max(a - offset, 0), b - offset) for a, b in spans]
        )
        n_attended = sum(stop - start for start, stop in spans)
        if not np.array_equal(positions[indices], np.arange(offset, n_attended)):
            raise ValueError(
                f"Conversation {leaf['conv_id']} has a gap in its position ids."
            )
        conv_tokens = tokens[indices].tolist()
        formatted = codec.decode(conv_tokens)
        # Every turn starts and ends outside the loss mask, so mask boundaries come in pairs.
        bounds = np.flatnonzero(np.diff(weights[indices] > 0)) + 1
        loss_texts = [
            codec.decode(conv_tokens[start:stop])
            for start, stop in bounds.reshape(-1, 2).tolist()
        ]
        yield {
            **leaf,
            "formatted": formatted,
            "loss_text": "".join(map(template.unescape, loss_texts)),
            "turns": template.turns(formatted),
        }
