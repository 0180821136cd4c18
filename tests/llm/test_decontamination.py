"""Test the prefix-filtered join against a brute-force sliding-window search."""

import random
import re

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.made_up import DOCUMENTS_SCHEMA, replace_random_words, random_words
from wardlink.llm import decontamination
from wardlink.llm.decontamination import OverlapCriteria, find_contamination
from wardlink.operators import skew
from wardlink.session import session_settings, create_small_dataframe

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def runs(words, length):
    return [
        words[n : n + length] for n in range(max(len(words) - length + 1, bool(words)))
    ]


def brute_force_contamination(text, items, overlap):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        for window in runs(tokenize(item_text), overlap.window_words):
            item_shingles = runs(window, overlap.shingle_words)
            for start in range(len(words) - len(window) + 1):
                doc_shingles = runs(
                    words[start : start + len(window)], overlap.shingle_words
                )
                if 100 * sum(
                    map(list.__eq__, item_shingles, doc_shingles)
                ) >= overlap.percent * len(item_shingles):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    ("overlap", "broadcast"),
    [(OverlapCriteria(), 1 << 20), (OverlapCriteria(8, 2, 70), 0)],
)
def test_contamination_matches_brute_force(spark, monkeypatch, overlap, broadcast):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast)
    rng = random.Random(3)
    passages = [random_words(rng, length, 4) for length in (4, 5, 7, 9, 10, 11, 25)] + [
        ["w0"] * 12
    ]
    items = [(n, " ".join(passage)) for n, passage in enumerate(passages)]
    items += [
        items[6],
        (20, items[6][1]),
        (None, "x y"),
        (21, "Ünï"),
        (22, None),
        (23, "?!"),
    ]
    texts = [None, "", "--", "X,y", "ÜNï ünï", items[6][1].upper().replace(" ", "_\n")]
    for _ in range(60):
        excerpt = replace_random_words(rng, rng.choice(passages), rng.randrange(2))[
            rng.randrange(2) :
        ]
        padding = [random_words(rng, rng.choice([0, 3, 30]), 4) for _ in range(2)]
        texts.append(" ".join(padding[0] + excerpt * rng.choice([1, 2]) + padding[1]))

    docs_df = create_small_dataframe(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)
    actual = find_contamination(
        docs_df, create_small_dataframe(spark, items, ITEMS_SCHEMA), overlap
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.stop)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            texts[row.doc_id], items, overlap
        )
        assert row.n_hit == len(hit_positions)


def test_large_benchmark_shuffles_few_shingles_and_salts_hot_key(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(decontamination, "FILTER_SLOTS", 50)
    join_stats = []
    original_ways_to_split = skew.ways_to_split

    def spy_ways_to_split(df, keys):
        splits = original_ways_to_split(df, keys)
        if "text" in df.columns:
            join_stats.append((df.count(), splits))
        return splits

    monkeypatch.setattr(skew, "ways_to_split", spy_ways_to_split)
    item_words = [f"i{n}" for n in range(300)]
    texts = [" ".join(f"d{doc_id}x{n}" for n in range(1000)) for doc_id in range(30)]
    texts += ["z " * 1000] * 12 + [" ".join(["a", *item_words[50:70], "b"]), None]
    docs_df = create_small_dataframe(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)
    items_df = create_small_dataframe(
        spark, [(1, " ".join(item_words)), (2, "z " * 10)], ITEMS_SCHEMA
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(
            find_contamination(docs_df, items_df), "doc_id", "n_hit"
        )
    assert actual == list(enumerate([0] * 30 + [1000] * 12 + [20, 0]))
    ((shuffled_count, splits),) = join_stats
    assert splits is not None and shuffled_count - 12 * 996 < 0.05 * 30 * 996


def test_handles_long_texts_null_or_duplicate_ids_and_column_name_collisions(spark):
    item_text = " ".join(random_words(random.Random(4), 10))
    rows = [
        (None, item_text),
        (None, "a"),
        (1, item_text),
        (1, item_text),
        (1, "b"),
        (2, "z " * 200_000 + item_text),
    ]
    docs_df = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 doc", "2 words", "3 n_hit"
    )
    items_df = create_small_dataframe(spark, [(7, item_text)], ITEMS_SCHEMA).selectExpr(
        "*", "1 window", "2 doc_id"
    )
    assert collect_sorted_rows(
        find_contamination(docs_df, items_df), "doc_id", "n_words", "n_hit"
    ) == [
        (None, 1, 0),
        (None, 10, 10),
        (1, 1, 0),
        (1, 10, 10),
        (1, 10, 10),
        (2, 200_010, 10),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    docs_df = create_small_dataframe(spark, [(1, "a b")], DOCUMENTS_SCHEMA)
    items_df = create_small_dataframe(spark, [], ITEMS_SCHEMA)
    assert collect_sorted_rows(find_contamination(docs_df, items_df)) == [
        (1, 2, 0, [], [])
    ]
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
