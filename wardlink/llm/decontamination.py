"""Detect benchmark contamination in documents with a prefix-filtered set join in pure Spark SQL.

Each window of a benchmark item is a set of positional shingles. A document span that contains all
but k of them must contain one of any k + 1, so only the k + 1 rarest in the corpus are joined.
Each match determines the start of a candidate span. If the span fits within the document, the
window's remaining shingles are verified at their offsets by comparing text rather than hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.llm.words import ascii_lower
from wardlink.operators.groups import aggregate
from wardlink.operators.joins import lookup_join
from wardlink.sources.scratch import Stage, working_tables, written_out

# Benchmark shingles are broadcast up to this size. Above it, a Bloom filter of at most FILTER_SLOTS
# 64-bit slots is broadcast instead, and only document shingles that pass the filter are shuffled.
MAX_BROADCAST_BYTES = 128 << 20
FILTER_SLOTS = 2_000_000

# Hash table overhead per entry, excluding the text.
_ENTRY_BYTES = 64

# Any ASCII characters except digits and lowercase letters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class OverlapCriteria:
    """Thresholds for matching a benchmark item in a document.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches a document span of the same length that has at least `percent` percent of its
    `shingle_words`-word shingles at the same offsets. At 100 percent the words must be identical.
    """

    window_words: int = 10
    shingle_words: int = 5
    percent: int = 100

    def __post_init__(self) -> None:
        if (
            not 0 < self.shingle_words <= self.window_words
            or not 0 < self.percent <= 100
        ):
            raise ValueError("Needs shingles that fit a window, and 1 to 100 percent.")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    overlap: OverlapCriteria = OverlapCriteria(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_words`, `n_hit`, `spans` and `item_ids` for each document row.

    `items` must have `item_id` and `text`. Tokenization lowercases A-Z and splits on
    non-alphanumeric ASCII characters. `n_hit` counts the words covered by a match, and `spans`
    lists them as zero-based, half-open (`start`, `stop`) ranges. `item_ids` is sorted and distinct.

    Texts are searched in full regardless of length. Null or blank documents and items have no words
    and no matches. Items with a null id still match but are omitted from `item_ids`. Each document
    row is evaluated on its own text, even if its id is null or duplicated. Other columns are
    ignored. Empty `items` produces no matches, and empty `docs` produces no rows.
    """
    with working_tables(docs.sparkSession) as stage:
        postings, hits = _find_occurrences(
            docs, items, overlap, id_column, text_column, stage
        )
        word_counts = postings.filter("is_first").select("doc", "n_words")
        doc_results = written_out(
            word_counts.join(_aggregate_hits(hits), "doc", "left")
        )
    return doc_results.select(
        F.col("doc.id").alias(id_column),
        F.col("n_words").cast("long"),
        F.expr(
            "aggregate(nvl(spans, array()), 0L, (n, s) -> n + s.stop - s.start) AS n_hit"
        ),
        F.expr("nvl(spans, array()) AS spans"),
        F.expr("nvl(item_ids, array()) AS item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    overlap: OverlapCriteria = OverlapCriteria(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, preserving all columns."""
    with working_tables(docs.sparkSession) as stage:
        _, hits = _find_occurrences(docs, items, overlap, id_column, text_column, stage)
        hit_keys = written_out(hits.select("doc").distinct())
    rows = docs.select(
        _row_key(docs, id_column, text_column), F.struct("*").alias("row")
    )
    return lookup_join(
        rows, hit_keys, ["doc"], "anti", counted_facts=hit_keys.count()
    ).select("row.*")


def _find_occurrences(
    docs: DataFrame,
    items: DataFrame,
    overlap: OverlapCriteria,
    id_column: str,
    text_column: str,
    stage: Stage,
) -> tuple[DataFrame, DataFrame]:
    """Return the postings and all occurrences (`doc`, `start`, `stop`, `item_ids`)."""
    windows = stage(_build_windows(items, overlap))
    docs = docs.select(
        _row_key(docs, id_column, text_column), _tokenize(docs[text_column])
    )
    postings = stage(_postings(docs, windows, stage))
    matches = postings.filter("shingle IS NOT NULL").drop("is_first")

    candidates = stage(
        lookup_join(
            matches, stage(_rarest_shingles(windows, matches)), ["shingle"], "inner"
        )
        .filter("length <= n_words AND position - place BETWEEN 0 AND n_words - length")
        .selectExpr("doc", "position - place AS start", "window")
        .distinct()
    )
    expected = (
        lookup_join(candidates, windows.drop("item_ids"), ["window"], "inner")
        .selectExpr(
            "doc",
            "start",
            "window",
            "needed",
            "posexplode(shingles) AS (place, shingle)",
        )
        .selectExpr("*", "start + place AS position")
    )
    verified = expected.join(matches, ["doc", "position", "shingle"], "semi")
    evaluated = aggregate(
        verified, ["doc", "start", "window"], enough="count(*) >= min(needed)"
    )
    hits = lookup_join(stage(evaluated.filter("enough")), windows, ["window"], "inner")
    return postings, hits.selectExpr(
        "doc", "start", "start + length AS stop", "item_ids"
    )


def _row_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    return F.struct(
        docs[id_column].alias("id"), F.xxhash64(text_column).alias("text")
    ).alias("doc")


def _tokenize(text: Column) -> Column:
    tokens = F.split(ascii_lower(F.coalesce(text, F.lit(""))), _SEPARATOR_PATTERN)
    return F.array_remove(tokens, "").alias("words")


def _ngrams(words: str, length: int) -> str:
    """Build SQL for all n-grams of `length` words. Shorter input yields one n-gram of all words."""
    starts_sql = f"sequence(1, greatest(size({words}) - {length - 1}, 1))"
    return f"transform({starts_sql}, start -> slice({words}, start, {length}))"


def _build_windows(items: DataFrame, overlap: OverlapCriteria) -> DataFrame:
    """Return each distinct `window` with `item_ids`, `length`, `shingles` and `needed` matches."""
    ngrams = items.select("item_id", _tokenize(items["text"])).selectExpr(
        "item_id", f"explode({_ngrams('words', overlap.window_words)}) AS words"
    )
    shingles_sql = f"transform({_ngrams('words', overlap.shingle_words)}, run -> array_join(run, ' '))"
    return (
        aggregate(
            ngrams.filter("size(words) > 0"), ["words"], item_ids="collect_set(item_id)"
        )
        .selectExpr(
            "array_join(words, ' ') AS window",
            "item_ids",
            "size(words) AS length",
            f"{shingles_sql} AS shingles",
        )
        .selectExpr("*", f"(size(shingles) * {overlap.percent} + 99) div 100 AS needed")
    )


def _postings(docs: DataFrame, windows: DataFrame, stage: Stage) -> DataFrame:
    """Find every `position` at which a `doc` contains a benchmark `shingle`, in a single pass.

    Each document also has one `is_first` row, possibly with a null shingle, to carry `n_words`.
    """
    item_shingles = windows.selectExpr("explode(shingles) AS shingle").distinct()
    widths, estimated_bytes = item_shingles.selectExpr(
        "collect_set(size(split(shingle, ' ')))",
        f"nvl(sum(octet_length(shingle) + {_ENTRY_BYTES}), 0)",
    ).first()
    widths = sorted(widths) or [1]
    offsets = range(widths[-1])
    shifted_words_sql = ", ".join(
        f"slice(words, {offset + 1}, size(words))" for offset in offsets
    )
    words = [f"run.`{offset}`" for offset in offsets]
    ngrams_sql = ", ".join(
        "concat(" + ", ' ', ".join(words[:width]) + ")" for width in widths
    )
    shingles = docs.selectExpr(
        "doc",
        "size(words) AS n_words",
        f"posexplode_outer(arrays_zip({shifted_words_sql})) AS (position, run)",
    ).selectExpr(
        "doc",
        "n_words",
        "position",
        f"posexplode(array({ngrams_sql})) AS (variant, text)",
    )
    shingles = shingles.selectExpr(
        "*", "nvl(position, 0) = 0 AND variant = 0 AS is_first"
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        joined = shingles.join(
            F.broadcast(item_shingles), F.expr("text = shingle"), "left"
        )
    else:
        candidates = stage(_prefilter_shingles(shingles, item_shingles))
        joined = lookup_join(
            candidates, item_shingles.selectExpr("shingle", "shingle AS text"), ["text"]
        )
    return joined.filter("is_first OR shingle IS NOT NULL").drop("variant", "text")


def _prefilter_shingles(shingles: DataFrame, item_shingles: DataFrame) -> DataFrame:
    """Keep `is_first` rows and rows whose `text` passes a Bloom filter of `item_shingles`.

    The result may include a few false positives.
    """

    def bloom_exprs(text: str) -> tuple[str, str]:
        bits = (
            f"shiftleft(1L, shiftright(hash({text}), {shift}) & 63)"
            for shift in (0, 6, 12)
        )
        return (
            f"pmod(xxhash64({text}), {FILTER_SLOTS}) AS slot",
            f"{' | '.join(bits)} AS bits",
        )

    slots = aggregate(
        item_shingles.selectExpr(*bloom_exprs("shingle")),
        ["slot"],
        known="bit_or(bits)",
    )
    return (
        shingles.selectExpr("*", *bloom_exprs("text"))
        .join(F.broadcast(slots), "slot", "left")
        .filter("is_first OR text IS NOT NULL AND (bits & known) = bits")
        .select(*shingles.columns)
    )


def _rarest_shingles(windows: DataFrame, matches: DataFrame) -> DataFrame:
    """Select enough of each window's rarest shingles that any occurrence must contain one."""
    shingles = windows.selectExpr(
        "window",
        "length",
        "size(shingles) - needed + 1 AS prefix",
        "posexplode(shingles) AS (place, shingle)",
    )
    rank_sql = "row_number() OVER (PARTITION BY window ORDER BY nvl(frequency, 0), shingle, place)"
    return (
        shingles.join(
            aggregate(matches, ["shingle"], frequency="count(*)"), "shingle", "left"
        )
        .selectExpr("*", f"{rank_sql} AS rarity")
        .filter("rarity <= prefix")
        .select("shingle", "window", "length", "place")
    )


def _aggregate_hits(hits: DataFrame) -> DataFrame:
    """Merge the occurrences in each `doc` into `spans` and collect their `item_ids`."""
    window_spec = "PARTITION BY doc ORDER BY start, stop"
    max_stop_sql = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    numbered = hits.selectExpr("*", f"start > {max_stop_sql} AS opens").selectExpr(
        "*", f"count_if(opens) OVER ({window_spec}) AS span"
    )
    spans = aggregate(
        numbered,
        ["doc", "span"],
        start="min(start)",
        stop="max(stop)",
        item_ids="array_distinct(flatten(collect_set(item_ids)))",
    )
    return aggregate(
        spans,
        ["doc"],
        spans="sort_array(collect_list((start, stop)))",
        item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
    )
