"""Synthetic labelled sentences for training the default span model. Contains no real PII.

Each sentence mixes filler text with entities and hard negatives. Dates, prices, versions and
headings teach the model that digits and uppercase letters alone do not indicate PII.
"""

import random
import re
import string
from collections.abc import Iterator

from sessionmill.llm.pii_features import (
    GIVEN_NAMES,
    MONTHS,
    STREET_ENDINGS,
    STREET_PREFIXES,
    STREET_WORDS,
    TITLES,
)
from sessionmill.llm.pii_patterns import Span
from sessionmill.llm.semi_markov import Example

# Entries are (kind, context prefixes, value templates). In a template, # is a digit, ^ an uppercase
# letter, ~ a hexadecimal digit, and {name} a placeholder defined in ``_fill_template``.
_ENTITY_TEMPLATES = [
    (
        "name",
        [
            "",
            "",
            "",
            "by ",
            "contact ",
            "Author: ",
            "Dear ",
            "Regards, ",
            "my name is ",
        ],
        [
            "{given} {Word}",
            "{given} {Word}",
            "{given} ^. {Word}",
            "{given} {given} {Word}",
        ],
    ),
    (
        "name",
        ["", "by "],
        ["{given} {Word}", "{given} {given}", "{given} {Word}-{Word}"],
    ),
    ("name", ["{title} ", "{title}. "], ["{Word}", "{Word} {Word}", "{given} {Word}"]),
    (
        "name",
        [
            "my name is ",
            "My name is ",
            "Name: ",
            "signed by ",
            "Sincerely, ",
            "je m'appelle ",
        ],
        ["{Word} {Word}", "{given}"],
    ),
    (
        "name",
        ["my name is ", "Name: ", "name: ", "signed by ", "Author: ", "Dear "],
        ["{GIVEN} {WORD}", "{WORD} {WORD}", "{lower_given} {word}"],
    ),
    (
        "address",
        ["", "", "at ", "lives at ", "Address: ", "ship to "],
        [
            "{number} {Word} {street}",
            "{number} {Word} {Word} {street}",
            "{number} {Word} {street}, {Word}, ^^ #####",
            "{number} {Word} {street}, Apt {number}",
            "{number} {via} {Word}, ##### {Word}",
            "{via} {Word} {number}",
            "{Word}{ending} {number}",
            "{Word}{ending} {number}, ##### {Word}",
        ],
    ),
    (
        "local_phone",
        ["", "", "call ", "call me at ", "phone: ", "Tel. ", "fax "],
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "1-###-###-####",
            "0# ## ## ## ##",
        ],
    ),
    (
        "local_phone",
        ["call ", "phone: ", "phone ", "Tel. ", "Tel: ", "mobile ", "phone number is "],
        ["###-####", "0## #### ####", "0### #######", "### ### ####", "##########"],
    ),
    (
        "national_id",
        ["", "", "SSN ", "SSN: ", "social security number "],
        ["###-##-####"],
    ),
    (
        "national_id",
        ["passport ", "passport number ", "SSN: "],
        ["#########", "^########"],
    ),
    (
        "account",
        ["", "", "", "card ", "account ", "IBAN ", "IBAN: "],
        [
            "################",
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "^^####################",
            "^^##^^^^##############",
            "^^## #### #### #### #### ##",
            "^^## ^^^^ #### #### #### ##",
        ],
    ),
    (
        "birth_date",
        [
            "born ",
            "born on ",
            "DOB: ",
            "DOB ",
            "date of birth: ",
            "birthday is ",
            "geboren am ",
        ],
        ["{date}"],
    ),
    (
        "secret",
        [
            'token = "',
            'api_key = "',
            'secret: "',
            "token=",
            "password: ",
            "password = ",
            "Bearer ",
        ],
        ["~" * 32, "~" * 40, "{random}", "{random}", "{word}{number}"],
    ),
    ("secret", ["password: ", "Password: ", "password = ", 'secret: "'], ["{word}"]),
    (
        "spelled_email",
        ["", "write to ", "email: ", "mail "],
        [
            "{word} [at] {word} [dot] {domain}",
            "{word}.{word} [at] {word} [dot] {domain}",
            "{word}[at]{word}.{domain}",
            "{word} (at) {word} (dot) {domain}",
            "{word}(at){word}.{domain}",
            "{word} at {word} dot {domain}",
        ],
    ),
    (
        "ipv6",
        ["", "from ", "IP "],
        [
            "2###:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
            "2###:~~#:~~~~::~~~~:~~#:~~~#",
            "fe80::~~~#",
        ],
    ),
]
_HARD_NEGATIVES = [
    *[
        "{number}",
        "####",
        "in 19##",
        "in 20##",
        "19##-20##",
        "{number}-{number}",
        "##:##",
        "##%",
    ],
    *[
        "${number}.##",
        "{number},###",
        "{number},###,###",
        "#####",
        "######",
        "#.####",
        "(20##)",
    ],
    *[
        "{date}",
        "on {date}",
        "since {date}",
        "updated: {date}",
        "is {date}",
        "{month} 20##",
    ],
    *[
        "version #.#",
        "Version #.#.",
        "v#.##.#",
        "version #.",
        "^^ ^^-^^ #.#.",
        "#.#.###.####",
    ],
    *[
        "page {number}",
        "Chapter {number}",
        "{number} {word}",
        "{number} {Word}",
        "order #######",
    ],
    *[
        "ISBN 978-#-##-######-#",
        "{number} {number} {number}",
        "id ##########",
        "{word}{number}",
    ],
    *["commit " + "~" * 40, "sha " + "~" * 32, "~" * 7],
    *['{word} = "{word}{number}"', "x = {number}"],
    *[
        "{Word}",
        "{Word}",
        "{Word}",
        "{Word}",
        "{Word} {Word}",
        "the {Word} {Word} {Word}",
    ],
    *[
        "{Word}. {Word} {Word}",
        "{Word}. {Word}. {Word} {Word} {Word} {Word}",
        "{word}. ^. {Word}",
    ],
    *[
        "by {Word}",
        "at {Word}",
        "is {Word}",
        "^. {Word}",
        "the ^^^ {Word}",
        "{Word}, {Word} #.#",
    ],
    *[
        "{word}@{word}.{domain} {Word}",
        "##.##.##.## {Word}",
        "a dot {word}",
        "{Word}: {Word}",
    ],
    *[
        "{WORD}",
        "{WORD} {WORD}",
        "{WORD} {WORD} {WORD}",
        "{Word}: {WORD} {WORD}",
        "{lower_given}",
    ],
    *[
        "{word}: {word}",
        "{Word}: {word}",
        "{word} = {word}",
        '{word}: "{word}"',
        "password {word}",
    ],
]
_DATE_TEMPLATES = [
    "19##-0#-1#",
    "##/##/19##",
    "##.##.19##",
    "{month} {day}, 19##",
    "{day} {month} 19##",
]
_FUNCTION_WORDS = (
    """the of and to a in is that for it with as was on be by at this from are
    der die und den von zu de la le et les des un en el que y los""".split()
)


def generate_synthetic_examples(n_examples: int, seed: int = 0) -> Iterator[Example]:
    """Generate labelled sentences. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    for _ in range(n_examples):
        filler = _random_filler(rng, 0)
        text, spans = filler[:1].upper() + filler[1:], []
        for n_remaining in reversed(range(rng.choice([1, 1, 2]))):
            if rng.random() < 0.45:
                text += _fill_template(rng.choice(_HARD_NEGATIVES), rng)
            else:
                kind, prefixes, templates = rng.choice(_ENTITY_TEMPLATES)
                prefix, value = (
                    _fill_template(rng.choice(options), rng)
                    for options in (prefixes, templates)
                )
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
                text += prefix + value + '"' * prefix.endswith('"')
            text += rng.choice([" ", " ", " ", ", ", ". "]) + _random_filler(
                rng, n_remaining
            )
        yield Example(text.rstrip(), spans)


def _random_word(rng: random.Random) -> str:
    syllables = range(rng.randint(2, 4))
    return "".join(
        rng.choice("bdfghklmnprstv") + rng.choice("aeiouéö") for _ in syllables
    )


def _random_filler(rng: random.Random, min_words: int) -> str:
    text = ""
    for _ in range(rng.randint(min_words, rng.choice([3, 3, 3, 12]))):
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.5 else _random_word(rng)
        text += word.capitalize() if text.endswith(". ") else word
        text += rng.choice([" "] * 7 + [", ", ". ", ". "])
    return text


def _fill_template(template: str, rng: random.Random) -> str:
    choices = {
        "#": string.digits,
        "^": string.ascii_uppercase,
        "~": "0123456789abcdef",
        "{given}": GIVEN_NAMES,
        "{title}": TITLES,
        "{street}": STREET_WORDS,
        "{via}": STREET_PREFIXES,
        "{ending}": STREET_ENDINGS,
        "{month}": MONTHS,
        "{domain}": ["com", "org", "net", "edu", "de", "fr"],
    }
    alphanumerics = string.ascii_letters + string.digits * 2
    factories = {
        "{word}": lambda: _random_word(rng),
        "{Word}": lambda: _random_word(rng).capitalize(),
        "{WORD}": lambda: _random_word(rng).upper(),
        "{GIVEN}": lambda: rng.choice(GIVEN_NAMES).upper(),
        "{lower_given}": lambda: rng.choice(GIVEN_NAMES).lower(),
        "{number}": lambda: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
        "{day}": lambda: str(rng.randint(1, 28)),
        "{date}": lambda: _fill_template(rng.choice(_DATE_TEMPLATES), rng),
        "{random}": lambda: "".join(rng.choices(alphanumerics, k=rng.randint(12, 44))),
    }
    return re.sub(
        r"[#^~]|\{\w+\}",
        lambda m: rng.choice(choices[m[0]]) if m[0] in choices else factories[m[0]](),
        template,
    )
