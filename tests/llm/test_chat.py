"""Test chat prefix trees with a worked example and round trips. All turns are synthetic."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from wardlink.llm import chat_template, chat_trees
from wardlink.llm.chat_digests import (
    SEQUENCES_TABLE,
    compute_round_trip_digests,
    digest_conversations,
)
from wardlink.llm.chat_template import ChatTemplate, TurnCodec, read_ranks
from wardlink.llm.chat_trees import format_trees, read_trees
from wardlink.llm.queries import read_table
from wardlink.session import create_small_dataframe
from wardlink.sources.store import TableStore

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TEMPLATE = ChatTemplate()
TEXT_FRAGMENTS = [
    *TEMPLATE.controls,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "s>",
    "\n",
    " ",
    "é",
    "🙂",
    "ok",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_escaping_removes_control_strings_and_is_reversible(text):
    escaped = TEMPLATE.escape(text)
    assert not any(control in escaped for control in TEMPLATE.controls)
    assert TEMPLATE.unescape(escaped) == text


@given(
    st.lists(st.tuples(*[st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)] * 2))
)
def test_codec_round_trips_arbitrary_roles_and_texts(turns):
    for template in (
        TEMPLATE,
        ChatTemplate(opens="[INST]", closes="[/INST]", reserved=()),
    ):
        codec = TurnCodec(template, BYTE_RANKS)
        tokens = [token for turn in turns for token in codec.encode(*turn)[0]]
        assert template.turns(codec.decode(tokens)) == turns


def test_shared_prefix_is_stored_once_with_positions_and_ancestors(spark):
    shared_prefix = [(0, "u", "q"), (1, "a", "xy")]
    rows = [(conv_id, *turn) for conv_id in (1, 2, 3) for turn in shared_prefix]
    rows += [(1, 2, "a", "1"), (2, 2, "a", "2")]
    template = ChatTemplate(learned_roles=("a",))
    (tree,) = format_trees(
        create_small_dataframe(spark, rows, TURNS_SCHEMA), BYTE_RANKS, template
    ).collect()
    decoded = "".join(
        "<>"[token - 256] if token > 255 else chr(token) for token in tree.token_ids
    )
    assert decoded in ("<u\nq><a\nxy><a\n1><a\n2>", "<u\nq><a\nxy><a\n2><a\n1>")
    assert tree.position_ids == [*range(16), *range(11, 16)]
    assert {n: w for n, w in enumerate(tree.loss_weights) if w} == {
        8: 3,
        9: 3,
        14: 1,
        19: 1,
    }
    assert tree.nodes == [
        (0, 5, []),
        (5, 11, [(0, 5)]),
        (11, 16, [(0, 11)]),
        (16, 21, [(0, 11)]),
    ]
    assert tree.leaves[0].asDict() == {"conv_id": 3, "part": 0, "parts": 1, "node": 1}


def test_packing_round_trips_and_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(chat_trees, "SHARD_CONVERSATIONS", 40)
    rng, ranks = random.Random(1), read_ranks()
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))) for _ in range(3)]
    roles = ["user", "assistant", "assistant", "tool\n</s>"]
    chats = {
        conv_id: [("system", "Be brief.")]
        + [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(5))]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    turns_df = create_small_dataframe(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    trees_df = format_trees(turns_df, ranks, max_tokens=400)

    decoded_rows = read_trees(trees_df, ranks).collect()
    assert (
        len(decoded_rows) == len(chats)
        and {row.conv_id: row.turns for row in decoded_rows} == chats
    )
    for row in decoded_rows:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
    packed_trees = sorted(trees_df.collect())
    assert max(len(tree.token_ids) for tree in packed_trees) <= 400
    assert sum(len(tree.nodes) for tree in packed_trees) < 0.6 * len(rows)
    assert (
        sorted(format_trees(turns_df.repartition(5), ranks, max_tokens=400).collect())
        == packed_trees
    )


def test_handles_nulls_ties_long_texts_and_column_name_collisions(spark):
    long_text = "a" * 50_000 + " " * 50_000 + "é" * 30_000
    ranks = read_ranks()
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [(None, 0, None, None), (2, 0, "assistant", long_text)]
    turns_df = create_small_dataframe(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 rank", "2 shard", "3 place"
    )
    decoded_df = read_trees(format_trees(turns_df, ranks), ranks)
    assert collect_sorted_rows(decoded_df, "conv_id", "turns.role", "turns.text") == [
        (None, [""], [""]),
        (1, ["user"] * 4, ["a", "a", "b", "last"]),
        (2, ["assistant"], [long_text]),
    ]
    empty_df = read_trees(format_trees(turns_df.limit(0), BYTE_RANKS), BYTE_RANKS)
    assert empty_df.collect() == digest_conversations(empty_df).collect() == []


def test_skewed_conversation_is_split_across_trees_and_reassembled(spark, monkeypatch):
    monkeypatch.setattr(chat_trees, "SHARD_CONVERSATIONS", 4)
    roles = ("user", "assistant")
    chats = {
        conv_id: [(n, roles[n % 2], f"é{conv_id}</s>{n}") for n in range(length)]
        for conv_id, length in {1: 205, 2: 10, 3: 11, 4: 1, None: 30}.items()
    }
    chats[5] = [(None, "assistant", "again")] * 200
    rows = [(conv_id, *turn) for conv_id, turns in chats.items() for turn in turns]
    turns_df = create_small_dataframe(
        spark, random.Random(2).sample(rows, len(rows)), TURNS_SCHEMA
    ).repartition(3)
    trees_df = format_trees(turns_df, BYTE_RANKS, max_turns=10)

    packed_trees = trees_df.collect()
    assert max(len(tree.nodes) for tree in packed_trees) <= 4 * 10
    assert (
        sum(any(leaf.conv_id == 1 for leaf in tree.leaves) for tree in packed_trees)
        >= 6
    )
    leaves = [leaf for tree in packed_trees for leaf in tree.leaves]
    expected_parts = {1: 21, 2: 1, 3: 2, 4: 1, 5: 20, None: 3}
    assert {leaf.conv_id: leaf.parts for leaf in leaves} == expected_parts

    def compute_expected_digests(turns):
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        formatted = "".join(
            f"<s>{role}\n{TEMPLATE.escape(text)}</s>" for _, role, text in turns
        )
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        return len(turns), turns_hash, len(loss_text), loss_hash, len(formatted)

    actual = digest_conversations(read_trees(trees_df, BYTE_RANKS)).collect()
    assert len(actual) == len(chats)
    assert {row[0]: row[1:] for row in actual} == {
        n: compute_expected_digests(turns) for n, turns in chats.items()
    }


def test_rejects_template_with_unescapable_control_strings():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(opens="<<a>>")


@pytest.mark.parametrize("max_turns", [2, 1024])
def test_token_positions_and_contexts_match_naive_trie(spark, max_turns):
    rng = random.Random(4)
    codec = TurnCodec(TEMPLATE, BYTE_RANKS)
    turns = [(role, text) for role in ("user", "assistant") for text in ("", "yes")]
    chats = [rng.choices(turns, k=rng.randint(1, 9)) for _ in range(60)]
    expected_trie = Counter()
    for chat in chats:
        context = ()
        for tokens, loss_span in (codec.encode(*turn) for turn in chat):
            for index, token in enumerate(tokens):
                context += (token,)
                expected_trie[context] += loss_span.start <= index < loss_span.stop

    rows = [
        (conv_id, n, *turn)
        for conv_id, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    trees_df = format_trees(
        create_small_dataframe(spark, rows, TURNS_SCHEMA),
        BYTE_RANKS,
        max_turns=max_turns,
    )
    actual_trie = Counter()
    for _, parts in groupby(sorted(trees_df.collect()), lambda tree: tree.tree_id):
        tokens, positions, weights = [], [], []
        for part in parts:
            assert part.offset == len(tokens)
            tokens += part.token_ids
            positions += part.position_ids
            weights += part.loss_weights
            for node in part.nodes:
                context = tuple(
                    t for start, stop in node.ancestors for t in tokens[start:stop]
                )
                for index in range(node.start, node.stop):
                    assert positions[index] == len(context)
                    context += (tokens[index],)
                    actual_trie[context] += weights[index]
    assert dict(actual_trie) == dict(expected_trie)


def test_long_text_tokenization_matches_tiktoken():
    ranks = read_ranks()
    codec = TurnCodec(TEMPLATE, ranks)
    pattern = chat_template._PRETOKENIZE_PATTERN
    reference_encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    whitespace_runs = [
        space * count
        for space in ("\n", " ", "\n\xa0", "\x1c")
        for count in (10_000, 10_001)
    ]
    for text in (
        "information\n" * 2000,
        "ab" * 20_000,
        *whitespace_runs,
        "it".join(whitespace_runs) + "'s",
    ):
        tokens, loss_span = codec.encode("assistant", text)
        assert tokens[loss_span] == reference_encoding.encode_ordinary(text)
    huge_text = "a" * 1_000_000 + " " * 2_000_000 + "b"
    assert TEMPLATE.turns(codec.decode(codec.encode("user", huge_text)[0])) == [
        ("user", huge_text)
    ]


def test_sample_conversations_round_trip_through_storage(spark, sample, tmp_path):
    turns_df = read_table(spark, sample, "conversations")
    digests_df = compute_round_trip_digests(turns_df, read_ranks(), str(tmp_path))
    chats = groupby(
        collect_sorted_rows(turns_df, "conv_id", "turn", "role", "text"),
        lambda row: row[0],
    )
    transcripts = {
        conv_id: "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        for conv_id, turns in chats
    }
    expected = [
        (conv_id, sha256(text.encode()).hexdigest())
        for conv_id, text in transcripts.items()
    ]
    assert collect_sorted_rows(digests_df, "conv_id", "turns_sha256") == expected
    stored_df = TableStore(spark, str(tmp_path)).read(SEQUENCES_TABLE)
    assert stored_df.selectExpr("sum(size(leaves))").first()[0] == digests_df.count()


def test_missing_tokenizer_dir_raises_helpful_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        read_ranks()
