"""Detect benchmark items in documents, including copies with different casing, punctuation or minor edits.

A SimHash is computed for every document window with the same length as an item. A block index returns all items of
that length whose SimHash is within a Hamming radius, and each candidate is verified by word shingle similarity. A
document shorter than an item is treated as a single window. Documents are never shuffled: the benchmark is shipped
to the tasks in blocks of bounded size, with one scan per block.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions import alias_exprs
from heliovane.llm.hamming_blocks import BlockIndex
from heliovane.llm.texts import (
    LARGE_ROW_WRITE_OPTIONS,
    decode_texts,
    cast_to_long,
    apply_text_udf,
    rehash,
    row_key,
    hash_ranges,
    iter_windows,
)
from heliovane.llm.window_simhash import simhash, window_simhashes
from heliovane.operators.keys import highest, join_salted
from heliovane.operators.ordering import with_running
from heliovane.session import spread, stage

_MATCHES_TYPE = "array<struct<item_id: long, start_word: long, n_words: long, distance: int, similarity: double>>"

# Estimated task memory per word of an item, and per item for its index entries.
_BYTES_PER_WORD, _BYTES_PER_ITEM = 50, 4000
_WINDOW_BATCH_SIZE = 2**15
# Maximum length of a short word, in bytes.
_SHORT_WORD_LENGTH = 3

_SEPARATORS_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"


class MatchCriteria(NamedTuple):
    """Thresholds for matching a window to a benchmark item.

    The SimHashes must differ in at most `radius` bits, and the window must contain at least `min_similarity` of the
    item's total shingle weight, using shingles of `shingle_words` words. Each occurrence of a shingle found in n of
    the N items has weight ln(1 + N / n), which downweights wording shared by many items.

    An edit flips a random number of fingerprint bits. Among sufficiently similar copies with one word changed, about
    0.1% differ by more than 11 bits and 5% by more than 7. An exact copy is found at any radius.
    """

    radius: int = 11
    shingle_words: int = 5
    min_similarity: float = 0.8


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the row `key` and `matches` for each row of `docs` and each benchmark block.

    A match is the best window for an `item_id`, with ties going to the earliest: `start_word`, `n_words`, Hamming
    `distance` and `similarity`. Words are case-folded runs of letters and digits; null or empty texts have none.
    Items shorter than a shingle never match. A document shorter than an item is treated as a single window.
    The options are `criteria` and `block_bytes`, the per-task memory budget for a block. Block size affects the
    number of scans, never the matches.
    """
    texts = spread(docs.select(row_key().alias("key"), "text"))
    scans = (
        stage(texts.select("key", matches))
        for matches in _iter_block_matches(benchmark, **options)
    )
    return reduce(DataFrame.union, scans)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the `matches` from `find_benchmark_matches` per distinct row."""
    aggregations = dict(
        matches="array_sort(array_distinct(flatten(collect_set(matches))))"
    )
    report = (
        find_benchmark_matches(docs, benchmark, **options)
        .groupBy("key")
        .agg(*alias_exprs(**aggregations))
    )
    return report.selectExpr(
        "key.doc_id", "size(matches) > 0 AS contaminated", "matches"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` for which `find_benchmark_matches` finds no match, preserving all columns."""
    clean_df = spread(docs)
    for block, matches in enumerate(_iter_block_matches(benchmark, **options)):
        clean_df = (
            stage(clean_df, **LARGE_ROW_WRITE_OPTIONS) if block else clean_df
        ).filter(F.size(matches) == 0)
    return clean_df


def normalise_texts(texts: pa.Array) -> list[bytes]:
    """Case-fold the texts and replace everything except letters, combining marks and digits with spaces."""
    casefolded = pa.array(
        [text.casefold() for text in decode_texts(texts)], pa.large_string()
    )
    encoded = pc.replace_substring_regex(casefolded, _NON_ASCII_SEPARATOR, " ").cast(
        pa.large_binary()
    )
    return [text.translate(_SEPARATORS_TO_SPACES) for text in encoded.to_pylist()]


def _iter_block_matches(
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_bytes: int = 64 * 2**20,
) -> Iterator[Column]:
    """Yield a `matches` column expression for each benchmark block. Always yields at least one."""
    items = _build_weighted_items(benchmark, criteria.shingle_words, block_bytes)
    for block in range(highest(items, "block") + 1):
        matcher = _BlockMatcher(
            items.filter(F.col("block") == block).toArrow().to_pylist(), criteria
        )
        yield apply_text_udf(matcher.matches, _MATCHES_TYPE).alias("matches")


def _build_weighted_items(
    benchmark: DataFrame, shingle_words: int, block_bytes: int
) -> DataFrame:
    """Return the distinct items with their `words`, ordered shingle `weights` and assigned `block`."""
    words = apply_text_udf(
        lambda texts: [b" ".join(text.split()) for text in normalise_texts(texts)],
        "binary",
    ).cast("string")
    items = benchmark.select(cast_to_long("item_id"), words.alias("words")).distinct()
    items = stage(items).selectExpr(
        "*", "split(words, ' ') AS list", "xxhash64(item_id, words) AS item"
    )
    items = items.filter(f"size(list) >= {max(shingle_words, 2)}")

    shingles_expr = f"transform(sequence(1, size(list) - {shingle_words - 1}), at -> slice(list, at, {shingle_words}))"
    shingles = items.selectExpr(
        "item", f"posexplode({shingles_expr}) AS (place, shingle)"
    )
    weights = shingles.groupBy("shingle").agg(
        *alias_exprs(weight=f"ln(1 + {items.count()} / count(DISTINCT item))")
    )
    aggregations = dict(
        weights="array_sort(collect_list(struct(place, weight))).weight"
    )
    by_item = join_salted(shingles, weights, ["shingle"], salt="item").groupBy("item")
    weighted_df = items.join(by_item.agg(*alias_exprs(**aggregations)), "item")

    # Assign blocks in order of item length, since each distinct length in a block adds to the scan cost.
    sized_df = stage(
        weighted_df.selectExpr(
            "item_id", "words", "weights", "bigint(size(list)) AS n_words"
        )
    )
    cumulative_df = with_running(
        sized_df, "sum", f"n_words * {_BYTES_PER_WORD} + {_BYTES_PER_ITEM}", "n_words"
    )
    return stage(
        cumulative_df.selectExpr(
            *sized_df.columns, f"earlier DIV {block_bytes} AS block"
        )
    )


class _WordSequence:
    """The concatenated words of a batch of normalised texts. `firsts` holds each text's starting word offset.

    A word's feature is its hash. Short words are common enough to bias all fingerprints, so they are hashed
    together with the preceding word. The first word of a window is therefore used only as context.
    """

    def __init__(self, texts: list[bytes]):
        self._joined = b" ".join([b"", *texts, b""])
        data = np.frombuffer(self._joined, np.uint8)
        self._starts, self._ends = (
            (np.flatnonzero(np.diff(data != ord(" "))) + 1).reshape(-1, 2).T
        )
        self.firsts = np.searchsorted(
            self._starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        hashes = hash_ranges(data, self._starts, self._ends)
        self.features = rehash(
            hashes
            + rehash(np.roll(hashes, 1), 1)
            * (self._ends - self._starts <= _SHORT_WORD_LENGTH),
            0,
        )

    def simhashes(
        self, start: int, end: int, sizes: Iterable[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each of the ascending `sizes` with the fingerprints of its windows between two word offsets."""
        for n_features, fingerprints in window_simhashes(
            self.features[start + 1 : end], [size - 1 for size in sizes]
        ):
            yield n_features + 1, fingerprints

    def whole_simhashes(self, indices: np.ndarray) -> np.ndarray:
        """Return the fingerprints of the texts at `indices`, treating each text as a single window."""
        return np.array(
            [
                simhash(self.features[self.firsts[i] + 1 : self.firsts[i + 1]])
                for i in indices
            ],
            np.uint64,
        )

    def run(self, start: int, size: int) -> list[bytes]:
        return self._joined[self._starts[start] : self._ends[start + size - 1]].split()


class _BlockMatcher:
    """Match texts against one block of items. Indexes are built in the task, so only the items are serialised."""

    def __init__(self, items: list[dict], criteria: MatchCriteria):
        self._criteria = criteria
        self._by_size = defaultdict(list)
        self._indexes = {}
        for item in sorted(items, key=lambda item: item["n_words"]):
            self._by_size[item["n_words"]].append(item)
        self._shortest = {
            size: min(map(self._fewest_words, group))
            for size, group in self._by_size.items()
        }

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        best_matches = [{} for _ in range(len(texts))]
        words = _WordSequence(normalise_texts(texts))
        for text_idx, start, window, item, distance in chain(
            self._candidates(words), self._short_candidates(words)
        ):
            similarity = self._similarity(window, item)
            if similarity >= self._criteria.min_similarity:
                match = dict(
                    item_id=item["item_id"],
                    start_word=start,
                    n_words=len(window),
                    distance=distance,
                )
                current_best = best_matches[text_idx].get(
                    key := (item["item_id"], item["words"])
                )
                if not current_best or similarity > current_best["similarity"]:
                    best_matches[text_idx][key] = match | dict(similarity=similarity)
        return [list(text_matches.values()) for text_matches in best_matches]

    def _candidates(
        self, words: _WordSequence
    ) -> Iterator[tuple[int, int, list[bytes], dict, int]]:
        """Yield (text index, start, words, item, distance) for windows within the radius of an equal-length item."""
        max_size = max(self._by_size, default=1)
        for offset in range(0, len(words.features), _WINDOW_BATCH_SIZE):
            for size, fingerprints in words.simhashes(
                offset, offset + _WINDOW_BATCH_SIZE + max_size - 1, self._by_size
            ):
                for window_idx, item_idx, distance in self._index(size).search(
                    fingerprints[:_WINDOW_BATCH_SIZE]
                ):
                    start = offset + window_idx
                    text_idx = np.searchsorted(words.firsts, start, "right") - 1
                    if start + size <= words.firsts[text_idx + 1]:
                        yield text_idx, start - words.firsts[text_idx], words.run(
                            start, size
                        ), self._by_size[size][item_idx], distance

    def _short_candidates(
        self, words: _WordSequence
    ) -> Iterator[tuple[int, int, list[bytes], dict, int]]:
        """Yield the same tuples as `_candidates` for whole texts within the radius of a longer item."""
        lengths = np.diff(words.firsts)
        eligible_by_size = {
            size: np.flatnonzero((min_size <= lengths) & (lengths < size))
            for size, min_size in self._shortest.items()
        }
        short_indices = reduce(np.union1d, eligible_by_size.values(), lengths[:0])
        fingerprints = words.whole_simhashes(short_indices)
        for size, text_indices in eligible_by_size.items():
            if len(text_indices):
                for probe_idx, item_idx, distance in self._index(size).search(
                    fingerprints[short_indices.searchsorted(text_indices)]
                ):
                    text_idx = text_indices[probe_idx]
                    yield text_idx, 0, words.run(
                        words.firsts[text_idx], lengths[text_idx]
                    ), self._by_size[size][item_idx], distance

    def _fewest_words(self, item: dict) -> int:
        """Return the minimum word count needed to match `item`, assuming a text has its highest-weighted shingles."""
        cumulative_shares = np.round(
            np.cumsum(sorted(item["weights"], reverse=True)) / sum(item["weights"]), 9
        )
        return (
            int(cumulative_shares.searchsorted(self._criteria.min_similarity))
            + self._criteria.shingle_words
        )

    def _index(self, size: int) -> BlockIndex:
        if size not in self._indexes:
            words = _WordSequence(
                [item["words"].encode() for item in self._by_size[size]]
            )
            ((_, fingerprints),) = words.simhashes(0, len(words.features), [size])
            self._indexes[size] = BlockIndex(
                fingerprints[words.firsts[:-1]], self._criteria.radius
            )
        return self._indexes[size]

    def _similarity(self, window: list[bytes], item: dict) -> float:
        size = self._criteria.shingle_words
        unmatched_counts = Counter(iter_windows(window, size))
        matched_weights = []
        for shingle, weight in zip(
            iter_windows(item["words"].encode().split(), size), item["weights"]
        ):
            if unmatched_counts.get(shingle):
                unmatched_counts[shingle] -= 1
                matched_weights.append(weight)
        return round(sum(matched_weights) / sum(item["weights"]), 9)
