"""Generate labelled examples by inserting synthetic PII into passages of an unlabelled corpus.

Real PII is too rare to train on, and the regex patterns cover only its standard formats. Each
passage therefore gets random values in many formats, plus hard negatives such as dates and prices
that must not be tagged. All inserted values are synthetic; none comes from a real person.
"""

import random
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from playtally.llm.pii.patterns import KINDS, Span, luhn_sum, pattern_spans

# Braces delimit the labelled span in a template. Placeholders for random values:
# 9 digit, W word, O octet (0-255), X hex digits, H hex key, K alphanumeric key, C card number.
_TEMPLATES = {
    "email": (
        "{W@W.com}",
        "{W.W@W.org}",
        "{W.99@W9.W.com}",
        "<{W_W9@W-W.net}>",
        "mailto:{W@W.de}",
        "{W [at] W [dot] com}",
        "{W(at)W(dot)org}",
        "{W.W[at]W.net}",
        "{W (at) W.com}",
    ),
    "ip": (
        "{O.O.O.O}",
        "{O.O.O.O}",
        "host {O.O.O.O}:9999",
        "[{O.O.O.O}]",
        "{X:X:X:X:X:X:X:X}",
        "{X:X::X:X}",
    ),
    "card": ("{C}", "card {C}", "no. {C},"),
    "phone": (
        "{+9 (999) 999-9999}",
        "{+99 99 9999 9999}",
        "{+99999999999}",
        "{+99 9 99 99 99 99}",
        "{(999) 999-9999}",
        "{999-999-9999}",
        "{999.999.9999}",
        "tel. {0999 9999999}",
    ),
    "national_id": ("{999-99-9999}", "ssn: {999-99-9999}"),
    "secret": (
        'token = "{H}"',
        "api_key={K}",
        "secret: '{K}'",
        'key = "{K}"',
        "bearer {H}",
        '"password": "{K}"',
        "access_token={H}",
    ),
}
_HARD_NEGATIVES = (
    "9",
    "99",
    "999",
    "9999",
    "99999",
    "9.9.",
    "version 9.9",
    "v9.99.9",
    "$9,999.99",
    "99%",
    "2099-09-19",
    "19/09/2099",
    "19.09.2099",
    "19:59",
    "09:59:59",
    "1999-2099",
    "pp. 99-999",
    "(2099)",
    "[99]",
    "#9999",
    "+9",
    "9 999 999",
    "9.999.999",
    "99x99",
    "W9",
    "W-99",
    "@W",
    "W.W",
    "at W",
    "W = 99",
    'W = "W"',
    "W: W",
    "W_W_W",
    "https://W.com/W/99999",
    "W(W)",
    "WWWW",
    "|",
    "&",
    "*",
    "-",
    "W!!",
    "W###",
    "W$$$",
    "W%%%",
    "W&&&",
    "W***",
    "W?",
    "<W>",
)


class Example(NamedTuple):
    """A text labelled with all of its PII spans."""

    text: str
    spans: Sequence[Span]


def generate_labelled_examples(
    passages: Sequence[str], count: int, seed: int
) -> list[Example]:
    """Generate ``count`` short examples from ``passages``, or from random words if it is empty."""
    draw = random.Random(seed)
    tokenized_passages = [passage.split(" ") for passage in passages]
    return [_generate_example(draw, tokenized_passages) for _ in range(count)]


def _generate_example(draw: random.Random, passages: list[list[str]]) -> Example:
    text, spans = "", []
    for _ in range(2):
        filler = _sample_filler_text(draw, passages)
        matches = pattern_spans(filler)
        spans += [
            Span(kind, len(text) + start, len(text) + end)
            for kind, start, end in matches
        ]
        text += filler + draw.choice("    \n")
        if draw.random() < 0.55:
            kind = draw.choice(KINDS)
            parts = draw.choice(_TEMPLATES[kind]).replace("}", "{").split("{")
            prefix, value, suffix = (_render_template(draw, part) for part in parts)
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix
        else:
            text += " ".join(
                _render_template(draw, template)
                for template in draw.sample(_HARD_NEGATIVES, 2)
            )
        punctuation = draw.choice("!?;)#$%&*") * draw.randint(1, 3)
        text += draw.choice(
            (" ", " ", " ", ". ", ", ", "\n", f"{punctuation} ", f"{punctuation} ")
        )
    use_uppercase = draw.random() < 0.08 and len(text.upper()) == len(text)
    return Example(text.upper() if use_uppercase else text, spans)


def _sample_filler_text(draw: random.Random, passages: list[list[str]]) -> str:
    num_words = draw.randint(0, 7)
    if not passages or draw.random() < 0.25:
        return " ".join(_random_word(draw) for _ in range(num_words))
    words = draw.choice(passages)
    start = draw.randrange(len(words))
    return " ".join(words[start : start + num_words])


def _render_template(draw: random.Random, template: str) -> str:
    return "".join(
        _PLACEHOLDER_GENERATORS[char](draw) if char in _PLACEHOLDER_GENERATORS else char
        for char in template
    )


def _make_text_generator(
    alphabet: str, min_length: int, max_length: int
) -> Callable[[random.Random], str]:
    return lambda draw: "".join(
        draw.choices(alphabet, k=draw.randint(min_length, max_length))
    )


def _random_card_number(draw: random.Random) -> str:
    digits = [draw.randint(3, 6), *draw.choices(range(10), k=14)]
    number = "".join(map(str, [*digits, -luhn_sum([*digits, 0]) % 10]))
    return draw.choice(("", "", " ", "-")).join(
        number[i : i + 4] for i in range(0, 16, 4)
    )


_random_word = _make_text_generator(string.ascii_lowercase + "aeiou", 2, 9)
_PLACEHOLDER_GENERATORS = {
    "9": _make_text_generator(string.digits, 1, 1),
    "W": _random_word,
    "O": lambda draw: str(draw.randrange(256)),
    "X": _make_text_generator("0123456789abcdef", 2, 4),
    "H": _make_text_generator("0123456789abcdef", 24, 44),
    "K": _make_text_generator(string.ascii_letters + 2 * string.digits, 18, 36),
    "C": _random_card_number,
}
