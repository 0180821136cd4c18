"""Executor-side near-duplicate detection: shingling, MinHash, and verification in bounded cells."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardlink.llm.batches import (
    to_list_array,
    to_matrix,
    flatten_lists,
    concat_ranges,
    start_offsets,
    text_chunks,
)
from wardlink.llm.words import split_words

# An odd constant with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TensoredMinHash:
    """Near-duplicate criteria and the tensored MinHash LSH scheme used to find candidate pairs.

    Texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. Each set gets `halves` half keys of `half_width` minhashes,
    and each pair of half keys forms the key of one hash table. The defaults therefore yield 190
    tables of six minhashes from 60 minhashes instead of 1140, with a false negative rate of 3 in
    10,000 pairs at 75% similarity and 1 in 100,000 at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    halves: int = 20
    half_width: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.half_width, self.halves - 1) < 1:
            raise ValueError(
                "Needs a word per shingle, a minhash per half and two halves."
            )
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent.")

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets of this similarity match on at least two half keys."""
        match_prob = similarity**self.half_width
        return 1 - (1 - match_prob) ** (self.halves - 1) * (
            1 + (self.halves - 1) * match_prob
        )

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute `shingles`, their `size` and `digest`, and `halves` for each `node` and `text`."""
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                shingles, sizes = self._shingles(batch["text"][chunk])
                shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
                half_keys = self._half_keys(shingles, sizes[sizes > 0])
                yield pa.record_batch(
                    {
                        "node": batch["node"][chunk],
                        "size": sizes,
                        "digest": [
                            xxhash.xxh3_128_digest(shingle_set)
                            for shingle_set in shingle_sets
                        ],
                        "halves": to_list_array(
                            half_keys.ravel(), (sizes > 0) * self.halves
                        ),
                        "shingles": to_list_array(shingles.view(np.int64), sizes),
                    }
                )

    def verify(self, cell: pa.Table) -> pa.Table:
        """Return just enough edges (`a`, `b`) to connect a cell's near-duplicate `component`s.

        Exact similarity is computed only for pairs that collide in a hash table and are not yet
        connected. Shingles unique to one set are counted and dropped, which prunes most false
        positives.
        """
        components, labels = np.unique(
            cell["component"].to_numpy(), return_inverse=True
        )
        half_keys = to_matrix(cell["halves"])
        shingles, sizes = flatten_lists(cell["shingles"])
        _, shingles, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingles] > 1
        shared_counts = np.add.reduceat(is_shared, start_offsets(sizes), dtype=int)
        shingles = shingles[is_shared]
        offsets = start_offsets(shared_counts)
        in_current_row = np.zeros(len(doc_freqs), bool)
        roots = np.arange(len(components))

        pending = np.argsort(-shared_counts / sizes, kind="stable")
        pending = pending[self._similar(shared_counts, sizes + shared_counts)[pending]]
        while len(pending) > 1:
            row, pending = pending[0], pending[1:]
            candidates = pending[roots[labels[pending]] != roots[labels[row]]]
            if not len(candidates):
                break
            max_overlap = np.minimum(shared_counts[candidates], shared_counts[row])
            candidates = candidates[
                self._similar(max_overlap, sizes[candidates] + sizes[row])
            ]
            candidates = candidates[
                (half_keys[candidates] == half_keys[row]).sum(axis=1) >= 2
            ]
            if len(candidates):
                row_shingles = shingles[
                    offsets[row] : offsets[row] + shared_counts[row]
                ]
                in_current_row[row_shingles] = True
                hits = in_current_row[
                    shingles[
                        concat_ranges(offsets[candidates], shared_counts[candidates])
                    ]
                ]
                in_current_row[row_shingles] = False
                overlap = np.add.reduceat(
                    hits, start_offsets(shared_counts[candidates]), dtype=int
                )
                matches = candidates[
                    self._similar(overlap, sizes[candidates] + sizes[row])
                ]
                roots[np.isin(roots, roots[labels[matches]])] = roots[labels[row]]
        return pa.table({"a": components, "b": components[roots]})

    def _similar(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and the count per text."""
        vocabulary, word_ids, row_indices = split_words(pc.ascii_lower(texts))
        word_hashes = map(
            xxhash.xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_pylist()
        )
        word_counts = np.bincount(row_indices, minlength=len(texts))
        # Zero-pad each text so that one shorter than the shingle size still yields a shingle.
        pad_width = self.shingle_words - 1
        padded = np.zeros(len(row_indices) + pad_width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(row_indices)) + pad_width * row_indices] = np.fromiter(
            word_hashes, np.uint64
        )[word_ids]
        window_hashes = _hash_columns(
            [padded[i : len(padded) - pad_width + i] for i in range(pad_width + 1)]
        )

        shingle_counts = np.maximum(word_counts - pad_width, word_counts > 0)
        shingles = window_hashes[
            concat_ranges(start_offsets(word_counts + pad_width), shingle_counts)
        ]
        for row_shingles in np.split(shingles, np.cumsum(shingle_counts)[:-1]):
            row_shingles.sort()
        text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
        is_distinct = np.ones(len(shingles), bool)
        is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return shingles[is_distinct], np.bincount(
            text_indices[is_distinct], minlength=len(texts)
        )

    def _half_keys(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        offsets = start_offsets(sizes)
        keys = np.empty((len(sizes), self.halves), np.uint64)
        for half_idx in range(self.halves):
            key_parts = [np.full(len(sizes), half_idx, np.uint64)]
            for hash_idx in range(self.half_width):
                multiplier = (
                    xxhash.xxh32_intdigest(f"{half_idx} {hash_idx}".encode(), self.seed)
                    | 1
                )
                key_parts.append(
                    np.minimum.reduceat(high_bits * np.uint32(multiplier), offsets)
                )
            keys[:, half_idx] = _hash_columns(key_parts)
        return keys.view(np.int64)


def _hash_columns(columns: list[np.ndarray]) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of the column values in each row."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes
