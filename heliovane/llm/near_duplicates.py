"""Near-duplicate document detection using SimHash fingerprints and a distributed Gray-order index.

Fingerprints are deduplicated first, then range-partitioned into cells by Gray rank. Cell boundaries come from
quantiles, so dense clusters of similar fingerprints do not cause skew. The top-level index has one entry per cell
and is sent to every task; it prunes cells by their shared bits and routes each fingerprint to the few that remain.
The lower levels are built within each cell. The search finds every fingerprint within the distance threshold.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliovane.functions import alias_exprs
from heliovane.llm.components import connected_components
from heliovane.llm.gray_index import (
    RANK_SHIFTS,
    GrayIndex,
    gray_rank,
    find_aligned_boundary,
)
from heliovane.llm.texts import apply_text_udf, row_key, iter_windows
from heliovane.operators.components import find_component_roots
from heliovane.operators.keys import join_salted
from heliovane.session import spread, stage, task_count

# A task holds the index of one cell, about 100 bytes per fingerprint. A cell has at most twice this many.
FINGERPRINTS_PER_CELL = 500_000
_SHINGLE_BATCH_SIZE = 2**15
# Cell boundaries use the 53 leading bits of the rank, which a double represents exactly.
_FINE_BITS = 11


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the `doc_id`, signed `fingerprint` and `component_id` of every row.

    Fingerprints within Hamming distance `max_distance` are connected. The component id is the smallest `doc_id` in
    the connected component, or null if all its ids are null. Null or blank text has fingerprint 0 and is matched
    like any other. Duplicate rows are preserved.
    """
    groups_df = _assign_groups(docs, shingle_words, max_distance)
    return groups_df.selectExpr(
        "key.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Null ids sort last. Ties are broken by a hash of the text and then by the remaining columns, so exactly one copy
    of a duplicate row is kept. The text column is shuffled once.
    """
    canonical_keys_df = (
        _assign_groups(docs, shingle_words, max_distance)
        .filter("key = keeper")
        .selectExpr("string(key) AS key")
    )
    keyed_df = docs.select(
        row_key().cast("string").alias("key"), F.struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated_df = keyed_df.withColumn(
        "number", F.row_number().over(dedup_window)
    ).filter("number = 1")
    return deduplicated_df.join(canonical_keys_df, "key", "left_semi").select("row.*")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed SimHash: the bits set in over half of the XXH64 hashes (seed 42) of the word shingles.

    ASCII letters are lowercased. A text shorter than `shingle_words` is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, iter_windows(words, shingle_size)),
        repeat(42),
    )
    bit_counts = np.zeros(64, np.int64)
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).view(np.int64)[0]
    )


def find_near_duplicate_edges(
    distinct_df: DataFrame, max_distance: int, per_cell: int = FINGERPRINTS_PER_CELL
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all `fingerprint` pairs within `max_distance`.

    Tasks reduce each batch of pairs to a spanning forest. `distinct_df` is scanned several times.
    """
    if not (n_fingerprints := distinct_df.count()):
        return distinct_df.selectExpr("fingerprint AS a", "fingerprint AS b")
    n_cells = task_count(distinct_df.sparkSession, n_fingerprints, per_cell)
    route = partial(
        _route_to_cells, _build_cell_index(distinct_df, n_cells), max_distance
    )
    routed_df = distinct_df.select("fingerprint").mapInArrow(
        route, "cell long, is_visitor boolean, fingerprint long"
    )
    partitioned_df = routed_df.repartition(n_cells, "cell").sortWithinPartitions(
        "cell", "is_visitor"
    )
    return partitioned_df.mapInArrow(
        partial(_link_within_cells, max_distance), "a long, b long"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with the key of its group's canonical row as `keeper`."""
    fingerprint = apply_text_udf(
        lambda texts: [simhash(text, shingle_words) for text in texts.to_pylist()],
        "long",
    )
    texts_df = spread(docs.select(row_key().alias("key"), "text"))
    fingerprints_df = stage(texts_df.select("key", fingerprint.alias("fingerprint")))
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(
            *alias_exprs(first="min(struct(key.doc_id IS NULL AS no_id, key))")
        )
    )

    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    canonical_keys_df = components_df.groupBy("root").agg(
        *alias_exprs(keeper="min(first).key")
    )
    labels_df = stage(
        join_salted(
            components_df, canonical_keys_df, ["root"], salt="fingerprint"
        ).select("fingerprint", "keeper")
    )
    return join_salted(fingerprints_df, labels_df, ["fingerprint"], salt="key")


def _build_cell_index(distinct_df: DataFrame, n_cells: int) -> GrayIndex:
    """Build the top-level index, collecting only the minimum rank and shared bits of up to `n_cells` cells."""
    ranked_df = distinct_df.selectExpr("fingerprint", "fingerprint AS rank")
    for shift in RANK_SHIFTS:
        ranked_df = ranked_df.selectExpr(
            "fingerprint", f"rank ^ shiftrightunsigned(rank, {shift}) AS rank"
        )
    ranked_df = ranked_df.selectExpr(
        "fingerprint", f"shiftrightunsigned(rank, {_FINE_BITS}) AS rank"
    )

    probabilities = ((np.arange(n_cells) + 0.5) / n_cells).tolist()
    quantiles = np.unique(
        np.array(
            ranked_df.approxQuantile("rank", probabilities, 0.1 / n_cells), np.uint64
        )
    )
    # Aligned boundaries maximise the bit prefix shared by the fingerprints in a cell.
    splits = [
        -np.inf,
        -1.0,
        *find_aligned_boundary(quantiles[:-1], quantiles[1:]).astype(float).tolist(),
        np.inf,
    ]
    cells = (
        Bucketizer(splits=splits, inputCol="rank", outputCol="cell")
        .transform(ranked_df)
        .groupBy("cell")
    )
    summary = cells.agg(
        *alias_exprs(
            rank="min(rank)", ones="bit_and(fingerprint)", zeros="~bit_or(fingerprint)"
        )
    )
    summary = summary.drop("cell").toArrow().sort_by("rank")
    ranks, ones, zeros = (
        column.to_numpy().view(np.uint64) for column in summary.columns
    )
    return GrayIndex(ranks << _FINE_BITS, ones, zeros)


def _route_to_cells(
    cells: GrayIndex, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its own cell, and as a probe (`is_visitor`) to each later cell that may match it."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        owner_cells = np.searchsorted(cells.ranks, gray_rank(fingerprints), "right") - 1
        for candidates in cells.search(fingerprints, max_distance, owner_cells):
            row, cell = candidates.T
            yield pa.record_batch(
                dict(
                    cell=cell,
                    is_visitor=cell != owner_cells[row],
                    fingerprint=batch[0].take(row),
                )
            )


def _link_within_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each cell's members, which must sort first, then stream probes against the index and yield edges."""
    for (_, is_visitor), runs in groupby(_iter_cell_runs(batches), key=itemgetter(0)):
        probe_batches = map(itemgetter(1), runs)
        if not is_visitor:
            ranks = np.sort(gray_rank(np.concatenate(list(probe_batches))))
            members = ranks ^ ranks >> 1
            index = GrayIndex(ranks, members, ~members)
            probe_batches = [members]
        for probes in probe_batches:
            for matches in index.search(
                probes,
                max_distance,
                np.searchsorted(index.ranks, gray_rank(probes), "right"),
            ):
                pairs = np.stack(
                    [probes[matches[:, 0]], members[matches[:, 1]]], axis=1
                ).view(np.int64)
                if len(pairs):
                    yield pa.record_batch(
                        list(find_component_roots(pairs)), names=["a", "b"]
                    )


def _iter_cell_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], np.ndarray]]:
    for batch in batches:
        cell, is_visitor, fingerprints = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        run_starts = np.flatnonzero(np.diff(2 * cell + is_visitor, prepend=-1))
        for start, end in pairwise([*run_starts, len(batch)]):
            yield (cell[start], is_visitor[start]), fingerprints[start:end].view(
                np.uint64
            )
