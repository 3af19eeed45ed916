"""Extract the main text of web pages as the highest-scoring run of tokens (Pasternack and Roth, WWW 2009).

Words have positive scores and tags negative ones, so prose raises a run's score and dense markup lowers it. The
weights are learned from labelled pages. The best run is found in a single pass, and pages are never shuffled.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.llm.html_tokens import (
    BESIDE,
    BOUNDARY,
    HEADING_TAGS,
    INLINE_TAGS,
    INSIDE,
    LINK_WORD,
    UNMARKED,
    WORD,
    Token,
    extract_paragraphs,
    tokenize_html,
)
from heliovane.llm.texts import bounded_sample, decode_texts, apply_text_udf
from heliovane.session import spread, stage

# Maximum number of training pages, and maximum characters per training page.
TRAINING_PAGES, TRAINING_PAGE_CHARS = 400, 200_000

_PROSE_TAGS = (
    INLINE_TAGS
    | HEADING_TAGS
    | set("blockquote dd dl dt figcaption figure li ol p pre ul".split())
)
_SMALLEST_WEIGHT = 0.01
_LOWEST_PROSE_WEIGHT = -0.2
_MARGIN = 0.25
_LEARNING_RATE, _LARGEST_STEP, _EPOCHS = 0.1, 4, 4

Feature = tuple[str, str]


class Weights(dict[Feature, float]):
    """Token weights keyed by (zone, kind), with heuristic defaults for features not seen in training."""

    def __missing__(self, feature: Feature) -> float:
        zone, kind = feature
        if kind in (WORD, LINK_WORD):
            return 1.0 if kind == WORD and zone != BESIDE else _SMALLEST_WEIGHT
        if kind == BOUNDARY:
            return -50.0
        return -0.1 if zone == INSIDE or kind in _PROSE_TAGS else -3.25


def extract_main_text(pages: DataFrame, weights: Mapping[Feature, float]) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and its code point count `n_chars` for every row, keeping duplicates.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.
    The text is empty if `html` is null or has no words outside boilerplate. Ties go to the earliest run.
    """
    weights = Weights(weights)
    text = apply_text_udf(
        lambda sources: [
            extract_page_text(source, weights) for source in decode_texts(sources)
        ],
        "string",
        "html",
    )
    extracted = spread(pages.select("page_id", "url", "html")).select(
        "page_id", "url", text.alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def label_by_markup(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> DataFrame:
    """Auto-label a sample of pages, keeping those with exactly one marked article and using its content as `text`."""

    def extract_article_text(source: str) -> str | None:
        tokens = tokenize_html(source)
        if sum(token.kind == BOUNDARY for token in tokens) != 2:
            return None
        return "\n\n".join(
            extract_paragraphs(
                [token for token in tokens if token.zone == INSIDE]
            ).values()
        )

    text = apply_text_udf(
        lambda sources: list(map(extract_article_text, decode_texts(sources))),
        "string",
        "html",
    )
    return stage(
        bounded_sample(pages.select("html"), max_pages).withColumn("text", text)
    ).dropna()


def fit_weights(
    labelled: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_chars: int = TRAINING_PAGE_CHARS,
) -> Weights:
    """Fit weights on at most `max_pages` rows of `html` (up to `max_chars` characters) and ground-truth `text`.

    Uses an averaged structured perceptron with sign-constrained weights. Each page is also included without its
    semantic tag and class hints, so that the weights generalise to pages that have none.
    """
    sample = bounded_sample(labelled.select("html", "text").dropna(), max_pages).filter(
        F.length("html") <= max_chars
    )
    variants = [
        (tokenize_html(source, use_hints), text)
        for source, text in sample.collect()
        for use_hints in (True, False)
    ]
    examples = [(tokens, _find_labelled_run(tokens, text)) for tokens, text in variants]

    weights = Weights()
    averaging_correction = Counter()
    n_steps = _EPOCHS * len(examples)
    for step, (tokens, labelled_run) in enumerate(examples * _EPOCHS):
        target_counts = _count_features(labelled_run)
        predicted_counts = _count_features(
            _find_loss_augmented_run(tokens, weights, labelled_run)
        )
        # Only weight ratios matter, so the weight of a plain word on an unmarked page is fixed at 1.
        for feature in (target_counts | predicted_counts).keys() - {(UNMARKED, WORD)}:
            delta = _LEARNING_RATE * max(
                min(target_counts[feature] - predicted_counts[feature], _LARGEST_STEP),
                -_LARGEST_STEP,
            )
            new_weight = _clamp_weight(feature[1], weights[feature] + delta)
            averaging_correction[feature] += (
                (new_weight - weights[feature]) * step / n_steps
            )
            weights[feature] = new_weight
    return Weights(
        {
            feature: weight - averaging_correction[feature]
            for feature, weight in weights.items()
        }
    )


def extract_page_text(source: str, weights: Weights) -> str:
    return "\n\n".join(
        extract_paragraphs(find_best_run(tokenize_html(source), weights)).values()
    )


def find_best_run(tokens: Sequence[Token], weights: Weights) -> list[Token]:
    """Return the highest-scoring run of tokens, expanded to whole blocks so that no paragraph is truncated."""
    run = tokens[
        find_maximum_subarray(
            weights[token.zone, token.kind] * token.size for token in tokens
        )
    ]
    return _expand_to_blocks(tokens, [token.block for token in run])


def find_maximum_subarray(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice, empty if no score is positive. Ties go to the earliest end, then the shortest."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
    return best_slice


def _clamp_weight(kind: str, weight: float) -> float:
    """Keep word weights positive and tag weights negative, and stop a paragraph's few tags from outweighing a word."""
    if kind in (WORD, LINK_WORD):
        return max(weight, _SMALLEST_WEIGHT)
    return min(
        max(weight, _LOWEST_PROSE_WEIGHT) if kind in _PROSE_TAGS else weight,
        -_SMALLEST_WEIGHT,
    )


def _expand_to_blocks(tokens: Sequence[Token], blocks: Sequence[int]) -> list[Token]:
    return (
        [token for token in tokens if blocks[0] <= token.block <= blocks[-1]]
        if blocks
        else []
    )


def _find_labelled_run(tokens: Sequence[Token], text: str) -> list[Token]:
    """Return the tokens of the contiguous blocks that best match the ground-truth `text`."""
    target_paragraphs = {
        " ".join(paragraph.split()) for paragraph in text.split("\n\n")
    }
    blocks = extract_paragraphs(tokens)
    run = find_maximum_subarray(
        len(block) if block in target_paragraphs else -len(block)
        for block in blocks.values()
    )
    return _expand_to_blocks(tokens, list(blocks)[run])


def _find_loss_augmented_run(
    tokens: Sequence[Token], weights: Weights, labelled_run: Sequence[Token]
) -> list[Token]:
    """Return the best run after boosting the scores of words outside `labelled_run`, to enforce a training margin."""
    labelled_blocks = {token.block for token in labelled_run}
    losses = (
        _MARGIN * (token.kind == WORD and token.block not in labelled_blocks)
        for token in tokens
    )
    scores = (
        (weights[token.zone, token.kind] + loss) * token.size
        for token, loss in zip(tokens, losses)
    )
    return _expand_to_blocks(
        tokens, [token.block for token in tokens[find_maximum_subarray(scores)]]
    )


def _count_features(run: Sequence[Token]) -> Counter:
    """Sum token sizes by (zone, kind) from the first word of `run` through its last."""
    word_indices = [
        i
        for i, token in enumerate(run)
        if token.kind in (WORD, LINK_WORD) and token.size
    ]
    counts = Counter()
    for token in run[word_indices[0] : word_indices[-1] + 1] if word_indices else ():
        counts[token.zone, token.kind] += token.size
    return counts
