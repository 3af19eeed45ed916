"""Training data for the PII tagger, generated by injecting synthetic PII into unlabelled text.

Each value appears once with a cue phrase and may be repeated without one, so the model learns to rely on its skip
edges. Values in the same formats are also injected without a cue as negative examples, so it does not learn to flag
every capitalised word or long number. Some full names are identifiable only from a matching e-mail address.
Some names have only two letters, some are lowercase, and some secrets are plain lowercase words.
"""

import random
import string
from collections.abc import Iterator, Sequence
from itertools import chain, cycle, islice

from heliovane.llm.pii_patterns import Span

# Cue phrases for each kind of PII, in English, German, French and Spanish.
CUE_TEMPLATES = {
    "name": (
        "Mr. {}",
        "Mr {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Prof. {}",
        "Dear {},",
        "my name is {}",
        "Name: {}",
        "signed by {}",
        "Regards, {}",
        "Herr {}",
        "Frau {}",
        "Monsieur {}",
        "Madame {}",
        "Mme {}",
        "señor {}",
        "señora {}",
        "Sra. {}",
    ),
    "secret": (
        'token = "{}"',
        "token: {}",
        "password: {}",
        "password is {}",
        "password={}",
        'api_key = "{}"',
        "API key {}",
        "secret = '{}'",
        "Bearer {}",
        "Passwort: {}",
        "mot de passe : {}",
        "contraseña: {}",
    ),
    "phone": (
        "Phone: {}",
        "phone number {}",
        "Tel. {}",
        "call me {}",
        "call {}",
        "mobile {}",
        "fax {}",
        "Telefon {}",
        "téléphone {}",
        "teléfono {}",
    ),
    "account": (
        "IBAN {}",
        "IBAN: {}",
        "account {}",
        "account number {}",
        "passport {}",
        "passport no. {}",
        "SSN {}",
        "SSN: {}",
        "Konto {}",
        "compte {}",
        "cuenta {}",
    ),
}
NEGATIVE_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    "{}.",
    "({})",
    '"{}"',
    "in {}",
    "the {}",
    "it is {}",
    "made by {}",
    "order {}",
    "part number {}",
    "see no. {}",
    "version: {}",
    "commit {}",
    'checksum = "{}"',
    "id={}",
    "sort = '{}'",
    "tell me {}",
    "well, {},",
    "as before. {}",
)

_FALLBACK_PROSE = "The report was late. It covers the first 12 months of 2020, and Table 3 lists what is still open."
_PERSONAL_PER_TEXT, _HARMLESS_PER_TEXT = 5, 3
_SHARE_WITH_ADDRESSEE = 0.3
_SHARE_IN_LOWER_CASE = 0.2
_SHARE_OF_TWO_LETTERS = 0.15
# Some negative examples repeat many times, so the model does not treat repetition alone as evidence of PII.
_BARE_MENTIONS = (0, 0, 0, 1, 2, 3)
_HARMLESS_MENTIONS = (0, 0, 0, 1, 1, 2, 3, 8)


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> tuple[list[str], list[list[Span]]]:
    """Generate `count` texts by cycling through `passages`, and return them with the spans of the injected PII.

    Passages that already contain a cue phrase are skipped, since the value after it would be labelled as non-PII.
    """
    rng = random.Random(seed)
    cue_prefixes = [
        template.partition("{}")[0] for template in chain(*CUE_TEMPLATES.values())
    ]
    cue_free_passages = [
        text for text in passages if not any(prefix in text for prefix in cue_prefixes)
    ]
    examples = [
        _inject_pii(text, rng)
        for text in islice(cycle([_FALLBACK_PROSE, *cue_free_passages]), count)
    ]
    return [text for text, _ in examples], [spans for _, spans in examples]


def _inject_pii(passage: str, rng: random.Random) -> tuple[str, list[Span]]:
    segments = [(word, "", "", None) for word in passage.split(" ")]
    for is_pii in [True] * _PERSONAL_PER_TEXT + [False] * _HARMLESS_PER_TEXT:
        (kind,) = rng.choices(
            list(CUE_TEMPLATES),
            [len(templates) for templates in CUE_TEMPLATES.values()],
        )
        value = _generate_value(kind, rng)
        mentions = [
            (rng.choice(CUE_TEMPLATES[kind] if is_pii else NEGATIVE_TEMPLATES), value)
        ]
        words = value.split()
        variants = (
            [value, *words, words[-1].upper(), words[-1].lower()]
            if kind == "name"
            else [value]
        )
        n_repeats = rng.choice(_BARE_MENTIONS if is_pii else _HARMLESS_MENTIONS)
        mentions += zip(
            rng.choices(NEGATIVE_TEMPLATES, k=n_repeats),
            rng.choices(variants, k=n_repeats),
        )
        for template, variant in mentions:
            prefix, suffix = template.split("{}")
            segments.insert(
                rng.randint(0, len(segments)),
                (prefix, variant, suffix, kind if is_pii else None),
            )

    if rng.random() < _SHARE_WITH_ADDRESSEE:
        for segment in _generate_email_mentions(rng):
            segments.insert(rng.randint(0, len(segments)), segment)

    text, spans = "", []
    for prefix, value, suffix, kind in segments:
        if kind:
            spans.append(
                Span(
                    kind, len(text) + len(prefix), len(text) + len(prefix) + len(value)
                )
            )
        text += f"{prefix}{value}{suffix} "
    return text, spans


def _generate_email_mentions(
    rng: random.Random,
) -> Iterator[tuple[str, str, str, str | None]]:
    """Yield an e-mail address, then mentions of its owner's name without a cue phrase."""
    first_name = _generate_word(rng)
    last_name = _generate_word(rng)
    yield f"{first_name}.{last_name}@{_generate_word(rng)}.example", "", "", None
    for variant in [
        f"{first_name} {last_name}",
        *rng.choices([first_name, last_name], k=rng.choice(_BARE_MENTIONS)),
    ]:
        prefix, suffix = rng.choice(NEGATIVE_TEMPLATES).split("{}")
        yield prefix, variant.title(), suffix, "name"


def _generate_word(rng: random.Random) -> str:
    syllable_parts = "bcdfghjklmnprstvwz", "aeiou", ["", *"lnrs"]
    return "".join(map(rng.choice, syllable_parts * rng.randint(2, 4)))


def _generate_name(rng: random.Random) -> str:
    return _generate_word(rng)[: 2 if rng.random() < _SHARE_OF_TWO_LETTERS else None]


def _generate_value(kind: str, rng: random.Random) -> str:
    if kind == "name":
        name = " ".join(_generate_name(rng) for _ in range(rng.randint(1, 2)))
        return name if rng.random() < _SHARE_IN_LOWER_CASE else name.title()
    if kind == "secret":
        if rng.random() < _SHARE_IN_LOWER_CASE:
            return _generate_word(rng)
        alphabet = string.digits + rng.choice(
            ["abcdef", "ABCDEF", string.ascii_lowercase, string.ascii_letters]
        )
        return "".join(
            rng.choices(alphabet, k=rng.choice([7, 11, 19, 31, 39]))
        ) + rng.choice(string.digits)
    formats = {
        "phone": (
            "999-9999",
            "999-999-9999",
            "999 999 9999",
            "0999 9999999",
            "999.999.9999",
        ),
        "account": (
            "999-99-9999",
            "9999999999",
            "A99999999",
            "AA99999999999999999999",
            "AA9999999",
        ),
    }
    alphabets = {"9": string.digits, "A": string.ascii_uppercase}
    return "".join(
        rng.choice(alphabets.get(char, char)) for char in rng.choice(formats[kind])
    )
