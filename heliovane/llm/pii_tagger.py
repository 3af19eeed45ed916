"""A skip-chain CRF tagger for PII that can only be identified from context (Sutton and McCallum, 2004).

Tokens are runs of letters and digits, including dots and hyphens inside numbers. Chain edges connect adjacent tokens,
and skip edges connect mentions of the same word in a document, regardless of length, case and accents. A name with one
cue, as in "Dr. Vance", is therefore also recognised where it has no local context. Every token is a node and can be
labelled. A word's occurrence in lowercase, or in the local part of an address like first.last@host, is evidence of
whether its capitalised form is a name. Local-part tokens have no skip edges, since a regex matches the whole address.
"""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliovane.llm.crf import N_SWEEPS, Graph, RandomField
from heliovane.llm.pii_patterns import Span
from heliovane.llm.texts import rehash, hash_ranges

LABELS = ("none", "name", "secret", "phone", "account")

_CAPITAL = 1
_SMALL = 2
_DIGIT = 4
_UNDERSCORE = 8
_IN_NUMBER = 16
_MAX_CODE_POINT = 0xFFFF
_TEXT_SEPARATOR = "\n\n"
_LENGTH_BIN_EDGES = (2, 3, 4, 5, 8, 12, 20, 32)
_LOWERCASE_ENDPOINT_COUNTS = (2, 1, 0)
# The feature templates for the words preceding a token.
_CONTEXT = slice(4)
_CONFIDENCE_THRESHOLD = 0.8
_MIN_CUE_COUNT = 10


def _classify_character(character: str) -> int:
    if character.isalpha() or unicodedata.combining(character):
        return _CAPITAL if character.isupper() else _SMALL
    return _DIGIT if character.isdigit() else _UNDERSCORE if character == "_" else 0


def _in_email_local_part(
    code_points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return a mask of the token pairs joined by a dot or hyphen immediately before an at sign."""
    are_joined = (start[1:] - end[:-1] == 1) & np.isin(
        code_points[end[:-1]], list(b".-")
    )
    pair_starts = np.flatnonzero(are_joined & (code_points[end[1:]] == ord("@")))
    mask = np.zeros(len(start), bool)
    mask[pair_starts] = mask[pair_starts + 1] = True
    return mask


def _build_skip_edges(
    mention_keys: np.ndarray, nodes: np.ndarray, is_lower: np.ndarray
) -> np.ndarray:
    """Build skip edges from the first mention of each word in `nodes` to its other mentions.

    Non-lowercase mentions sort first, so "Mr. Brown" connects to "Brown" directly rather than through "a brown dog".
    """
    nodes = nodes[np.argsort(is_lower[nodes], kind="stable")]
    _, first_idx, word_idx = np.unique(
        mention_keys[nodes], return_index=True, return_inverse=True
    )
    skip_edges = np.stack([nodes[first_idx[word_idx]], nodes])
    return skip_edges[:, skip_edges[0] != skip_edges[1]]


def _split_edges_by_case(edges: np.ndarray, is_lower: np.ndarray) -> list[np.ndarray]:
    """Split edges into types by `_LOWERCASE_ENDPOINT_COUNTS`, so plain text does not dominate all pairwise weights."""
    n_lower_endpoints = is_lower[edges].sum(axis=0)
    return [
        edges[:, n_lower_endpoints == count] for count in _LOWERCASE_ENDPOINT_COUNTS
    ]


class Tagger:
    """A trained PII tagger, small enough to be serialised with each task."""

    def __init__(self, texts: Sequence[str], spans: Sequence[Sequence[Span]]):
        """Train on `texts` and their `spans`. Kinds not in `LABELS` are treated as non-PII."""
        characters = [chr(code) for code in range(_MAX_CODE_POINT + 1)]
        self._classes = np.array(list(map(_classify_character, characters)), np.uint8)
        self._folded = np.array(
            [ord(unicodedata.normalize("NFD", char.lower())[0]) for char in characters],
            np.uint64,
        )

        graph, (text_idx, start, _, is_lower, cue_candidates) = self._graph(texts)
        labels = np.zeros(len(text_idx), int)
        for i, text_spans in enumerate(spans):
            first, last = np.searchsorted(text_idx, [i, i + 1])
            for span in (span for span in text_spans if span.kind in LABELS):
                token_range = first + np.searchsorted(
                    start[first:last], [span.start, span.end]
                )
                labels[slice(*token_range)] = LABELS.index(span.kind)
        # Don't count the context of lowercase non-PII tokens, so preceding plain text does not make a word a cue.
        count_mask = np.ones(graph.features.shape, bool)
        count_mask[_CONTEXT] = ~is_lower | (labels > 0)
        self.field = RandomField.fit(graph, labels, len(LABELS), count_mask)

        # Keep the frequent cue candidates that occur with PII more than half the time.
        keys, n_positive = np.unique(cue_candidates[:, labels > 0], return_counts=True)
        _, n_total = np.unique(
            cue_candidates[np.isin(cue_candidates, keys)], return_counts=True
        )
        self._cues = keys[(n_positive >= _MIN_CUE_COUNT) & (2 * n_positive > n_total)]

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the PII spans of each text, merging adjacent tokens that have the same label."""
        graph, (text_idx, start, end, is_lower, cue_candidates) = self._graph(texts)
        labels = self._labels(graph, is_lower, cue_candidates)
        src, dst = np.concatenate(
            graph.edges[: -len(_LOWERCASE_ENDPOINT_COUNTS)], axis=1
        )
        continues_span = np.zeros(len(labels) + 1, bool)
        continues_span[dst] = labels[src] == labels[dst]
        spans_per_text = [[] for _ in texts]
        for first, last in zip(
            *(
                np.flatnonzero((labels > 0) & ~is_joined)
                for is_joined in (continues_span[:-1], continues_span[1:])
            )
        ):
            spans_per_text[text_idx[first]].append(
                Span(LABELS[labels[first]], int(start[first]), int(end[last]))
            )
        return spans_per_text

    def _labels(
        self, graph: Graph, is_lower: np.ndarray, cue_candidates: np.ndarray
    ) -> np.ndarray:
        """Predict labels, keeping those connected by same-label edges to a token with strong local evidence.

        Without this check, a frequently repeated word could be labelled through self-reinforcement alone. Lowercase
        words are common enough to pass the threshold by chance, so they only count as evidence with a learned cue.
        """
        labels = self.field.marginals(graph).argmax(axis=0)
        is_supported = (labels > 0) & (
            self.field.own_odds(graph)[labels, np.arange(len(labels))]
            > _CONFIDENCE_THRESHOLD
        )
        lowercase_nodes = np.flatnonzero(is_supported & is_lower)
        is_supported[lowercase_nodes] = np.isin(
            cue_candidates[:, lowercase_nodes], self._cues
        ).any(axis=0)
        edges = np.concatenate(graph.edges, axis=1)
        edges = edges[
            :, (labels[edges[0]] > 0) & (labels[edges[0]] == labels[edges[1]])
        ]
        for _ in range(N_SWEEPS):
            is_supported[edges[:, is_supported[edges].any(axis=0)]] = True
        return labels * is_supported

    def _graph(self, texts: Sequence[str]) -> tuple[Graph, tuple[np.ndarray, ...]]:
        """Build the token graph and return it with each node's position, case and cue candidates.

        No edge or feature crosses a text boundary.
        """
        joined = _TEXT_SEPARATOR.join(["", *texts, ""])
        code_points = np.minimum(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), _MAX_CODE_POINT
        ).astype(np.intp)
        text_starts = np.cumsum(
            [len(text) + len(_TEXT_SEPARATOR) for text in ["", *texts]]
        )
        classes = self._classes[code_points]
        folded = self._folded[code_points]
        between_digits = np.flatnonzero((classes[:-2] & classes[2:]) == _DIGIT) + 1
        classes[between_digits[np.isin(code_points[between_digits], list(b"-."))]] = (
            _IN_NUMBER
        )
        start, end = (np.flatnonzero(np.diff(classes > 0)) + 1).reshape(-1, 2).T
        text_idx = np.searchsorted(text_starts, start, "right") - 1
        word_hashes = hash_ranges(folded, start, end)
        word_shapes = np.bitwise_or.reduceat(classes, start).astype(np.uint64)
        mention_keys = word_hashes + rehash(text_idx.astype(np.uint64), 0)
        nodes = np.arange(len(start))
        is_lower = word_shapes == _SMALL

        def shift_within_text(values: np.ndarray, offset: int) -> np.ndarray:
            indices = np.clip(nodes + offset, 0, len(text_idx) - 1)
            return values[indices] * (
                (indices == nodes + offset) & (text_idx[indices] == text_idx)
            )

        def encode_delimiters(
            inner_idx: np.ndarray, outer_idx: np.ndarray
        ) -> np.ndarray:
            return folded[inner_idx] << 24 | folded[outer_idx] * (
                classes[outer_idx] == 0
            )

        def has_mention_in(token_mask: np.ndarray) -> np.ndarray:
            return np.asarray(
                pc.is_in(mention_keys, pa.array(mention_keys[token_mask])), np.uint64
            )

        in_email = _in_email_local_part(code_points, start, end)
        has_case_variant = np.where(
            is_lower, has_mention_in(~is_lower), has_mention_in(is_lower & ~in_email)
        )
        context = [shift_within_text(word_hashes, offset) for offset in (-3, -2, -1)]
        context.append(rehash(context[-1], 0) + is_lower)
        token_features = [
            word_shapes << 16
            | classes[start] << 4
            | np.digitize(end - start, _LENGTH_BIN_EDGES).astype(np.uint64),
            word_hashes,
        ]
        shape_cross_features = [
            np.where(in_email, 4, has_case_variant + 2 * has_mention_in(in_email)),
            encode_delimiters(start - 1, start - 2),
            encode_delimiters(end, end + 1),
            shift_within_text(word_shapes, -1),
        ]
        templates = [
            *context,
            *token_features,
            *(rehash(values, 0) + word_shapes for values in shape_cross_features),
        ]
        features = np.array([rehash(values, i) for i, values in enumerate(templates)])

        chain_src = np.flatnonzero(code_points[end[:-1]] != ord("\n"))
        gaps = start[chain_src + 1] - end[chain_src]
        chain_edges = [
            np.stack([chain_src, chain_src + 1])[:, gaps == size] for size in (1, 2)
        ]
        skip_edges = _build_skip_edges(
            mention_keys, np.flatnonzero(~in_email), is_lower
        )
        edges = [
            typed_edges
            for edge_group in [*chain_edges, skip_edges]
            for typed_edges in _split_edges_by_case(edge_group, is_lower)
        ]

        # Cue candidates are the previous word (accent-sensitive here), the previous bigram and the word itself.
        prev_word = shift_within_text(
            word_hashes
            + np.logical_or.reduceat((code_points > 127) & (classes > 0), start),
            -1,
        )
        cue_candidates = np.stack(
            [
                rehash(prev_word, 0),
                rehash(prev_word, 1) + context[1],
                word_hashes + is_lower,
            ]
        )
        return Graph(features, edges), (
            text_idx,
            start - text_starts[text_idx],
            end - text_starts[text_idx],
            is_lower,
            cue_candidates,
        )
