"""Encoding texts with a public vocabulary file."""

import hashlib
import json
import os
import string
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from heliovane.llm.texts import (
    as_bytes,
    decode_texts,
    split_by_offsets,
    flatten_binary,
    cast_to_long,
    apply_text_udf,
    to_utf8,
)
from heliovane.session import estimated_bytes, spread, task_count

# A task remembers the ids of this many distinct words, which takes about 85 MB.
_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 512
# The more text a task sees, and sees at once, the fewer of its words are new.
_STORED_BYTES_PER_TASK = 64 * 2**20
TEXT_BYTES_AT_ONCE = 2 * 2**20


class Tokenizer:
    """A `tokenizers` (.json) or SentencePiece (.model) vocabulary, which travels to the tasks with their code.

    Ids are the library's own, without begin, end or added special tokens, truncation or padding. They are packed
    as little-endian integers of `id_type`. `version` changes whenever the file or the library does.
    """

    def __init__(self, name: str = "byte_bpe_50k.json", folder: str | None = None):
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(
                f"{name} is neither a tokenizers (.json) nor a SentencePiece (.model) file."
            )
        self._file = path.read_bytes()
        self._is_json = path.suffix == ".json"
        library = tokenizers if self._is_json else sentencepiece
        self.version = hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self._file
        ).hexdigest()
        self._word_rules = (
            _WordRules.of(json.loads(self._file)) if self._is_json else None
        )
        model = self._load()
        n_ids = (
            max(model.get_vocab().values()) + 1 if self._is_json else model.vocab_size()
        )
        self.id_type = np.dtype("<u2" if n_ids <= 2**16 else "<u4")
        self._model, self._known = None, {}

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of UTF-8 `texts` end to end, each text followed by `end_id` if given, and their offsets."""
        if self._model is None:
            self._model = self._load()
        ids, offsets = (
            self._encode_by_word(texts)
            if self._word_rules
            else self._encode_whole(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _load(self):
        if not self._is_json:
            return sentencepiece.SentencePieceProcessor(model_proto=self._file)
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self._file)
        model.no_truncation()
        model.no_padding()
        return model

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        def ids_of(text: str) -> list[int]:
            return (
                self._model.encode(text, add_special_tokens=False).ids
                if self._is_json
                else self._model.encode(text)
            )

        encoded = [np.array(ids_of(text), self.id_type) for text in decode_texts(texts)]
        return np.concatenate(encoded), np.cumsum([0, *map(len, encoded)])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same ids as for the whole texts, but the library sees each distinct word only once."""
        data, offsets = flatten_binary(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = self._word_rules.is_border.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        words = split_by_offsets(data, cuts).dictionary_encode()
        of_words, places = self._packed_ids(words.dictionary)
        packed, ends = flatten_binary(of_words.take(places[words.indices.to_numpy()]))
        return (
            packed.view(self.id_type),
            ends[np.searchsorted(cuts, offsets)] // self.id_type.itemsize,
        )

    def _packed_ids(self, distinct: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The packed ids of some words in any order, and the place of each word among them."""
        known = pa.array(
            list(map(self._known.get, as_bytes(distinct))), pa.large_binary()
        )
        is_new = np.asarray(known.is_null())
        new = distinct.filter(is_new)
        strings = decode_texts(new)
        calls = [
            strings[first : first + _WORDS_PER_CALL]
            for first in range(0, len(strings), _WORDS_PER_CALL)
        ]
        encodings = self._model.encode_batch_fast(
            calls, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.id_type
        )
        # Tokens cover the bytes of the words without a gap, which tells where one word's ids end.
        covered = np.cumsum(self._word_rules.token_bytes[ids])
        packed = split_by_offsets(
            ids,
            np.searchsorted(
                covered, flatten_binary(pa.array(strings, pa.string()))[1], "right"
            ),
        )
        if len(self._known) < _WORD_CACHE_SIZE:
            is_short = pc.less_equal(pc.binary_length(new), _MAX_CACHED_WORD_LENGTH)
            self._known.update(
                zip(as_bytes(new.filter(is_short)), as_bytes(packed.filter(is_short)))
            )
        places = np.where(
            is_new, len(known) + np.cumsum(is_new) - 1, np.arange(len(known))
        )
        return pa.concat_arrays([known, packed.cast(known.type)]), places


class _WordRules(NamedTuple):
    """For a byte-level vocabulary: the pairs of bytes that no token spans, and the number of bytes of each token."""

    is_border: np.ndarray
    token_bytes: np.ndarray

    @classmethod
    def of(cls, settings: dict) -> "_WordRules | None":
        """The rules of a tokenizer file, or None if it has a setting by which a word's ids depend on its neighbours."""
        splitter = settings.get("pre_tokenizer") or {}
        model = settings["model"]
        added = settings["added_tokens"]
        if (
            settings.get("normalizer")
            or (splitter.get("type"), model.get("type")) != ("ByteLevel", "BPE")
            or splitter.get("add_prefix_space")
            or not splitter.get("use_regex", True)
            or any(
                map(
                    model.get,
                    ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
                )
            )
            or any(
                token[flag]
                for token in added
                for flag in ("lstrip", "rstrip", "single_word")
            )
            or not model["vocab"].keys()
            >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        ):
            return None

        # The split pattern starts anew where white space begins, and where a run of letters ends.
        may_end_space = {
            chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
        }
        letters = set(string.ascii_letters.encode())
        is_border = np.zeros((256, 256), bool)
        is_border[np.ix_(list(set(range(256)) - may_end_space), list(b" \t\r\n"))] = (
            True
        )
        is_border[np.ix_(list(letters), list(set(range(128)) - letters))] = True
        sizes = {id: len(token) for token, id in model["vocab"].items()}
        for token in added:
            content = list(token["content"].encode())
            is_border[content[:-1], content[1:]], sizes[token["id"]] = False, len(
                content
            )
        return cls(
            is_border,
            np.array([sizes.get(id, 0) for id in range(max(sizes) + 1)], np.int32),
        )


def coalesce_documents(docs: DataFrame) -> DataFrame:
    """`doc_id` and the UTF-8 `text`, with small partitions merged as far as that leaves no core idle."""
    texts = spread(docs.select(cast_to_long(), to_utf8("text").alias("text")))
    return texts.coalesce(
        min(
            task_count(
                docs.sparkSession, estimated_bytes(texts), _STORED_BYTES_PER_TASK
            ),
            2**30,
        )
    )


def tokenize(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int | None = None
) -> DataFrame:
    """`doc_id` and the packed `token_ids` of every row. A null or empty text has `end_id` alone, or no id."""
    ids = apply_text_udf(
        lambda texts: split_by_offsets(*tokenizer.encode(texts, end_id)),
        "binary",
        "text",
        TEXT_BYTES_AT_ONCE,
    )
    return coalesce_documents(docs).select("doc_id", ids.alias("token_ids"))
