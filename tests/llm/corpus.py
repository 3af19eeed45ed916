"""Small test corpora. All texts, names and numbers are synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from heliovane.schemas import build_schema
from tests.support import make_arrow_table, make_df

# Column names that the operators also use internally.
COLLIDING_COLUMNS = "key row bucket digest content fingerprint cohort kept spans n_tokens original matches draw _lane".split()
_EXTRA_COLUMN_TYPES = dict.fromkeys(COLLIDING_COLUMNS, "string")

DOCUMENTS = build_schema(
    doc_id="long",
    text="string",
    lang="string",
    source="string",
    n_chars="long",
    **_EXTRA_COLUMN_TYPES,
)
PAGES = build_schema(
    page_id="long", url="string", html="string", text="string", **_EXTRA_COLUMN_TYPES
)
BENCHMARK = build_schema(item_id="long", text="string")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# (doc_id, text) rows covering nulls, blanks, special characters, very long text, and duplicate texts, rows and ids.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, "Two  WORDS"),
    (
        6,
        "no break 　 wide  \x1c x \x00 🌞 é İß <|endoftext|>  <|endoftext|> it's  \n\n end ",
    ),
    (7, generate_text(7, 220_000)),
    (8, "x" * 30_000),
    (-9, generate_text(9, 80)),
    (2**62, generate_text(9, 80)),
    (11, generate_text(11, 60)),
    (11, generate_text(11, 60)),
    (12, generate_text(12, 50)),
    (12, generate_text(13, 50)),
    (None, generate_text(14, 45)),
    (None, None),
    (15, "again and " * 50),
]


def _document_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Expand (doc_id, text) or (doc_id, text, lang, source) tuples to match the `DOCUMENTS` schema."""
    return [
        (*(*row, None, None)[:4], len(row[1] or ""), *COLLIDING_COLUMNS) for row in rows
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, _document_rows(rows), DOCUMENTS)


def make_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, [(*row, "stale", *COLLIDING_COLUMNS) for row in rows], PAGES)


def write_corpus(folder: Path, documents=(), pages=(), benchmark=()) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(_document_rows(documents), DOCUMENTS),
        folder / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table([(*row, "stale", *COLLIDING_COLUMNS) for row in pages], PAGES),
        folder / "pages.parquet",
    )
    pq.write_table(make_arrow_table(benchmark, BENCHMARK), folder / "benchmark.parquet")
    return str(folder)


@cache
def _load_reference_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


@cache
def library_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return (
        _load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
