"""Synthetic PII training examples for an unlabelled corpus.

Synthetic PII values and hard negatives are inserted among words sampled from the corpus, so the
model sees them in that corpus's languages. A model trained this way learns the formats defined
here. Real annotations, if available, can supplement or replace these examples.
"""

import math
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from mulescope.llm import pii_candidates
from mulescope.llm.pii_candidates import (
    CARD,
    CONTEXT_KEYWORDS,
    EMAIL,
    IBAN,
    IP,
    PHONE,
    SECRET,
    SSN,
    Span,
)
from mulescope.llm.sampling import sample_bottom_k
from mulescope.plans.literals import parse_arrow_schema, create_small_table
from mulescope.plans.scratch import materialize_counted

ANNOTATED_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"

# Each placeholder in a format is replaced with one random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": "123456789",
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Formats for each PII kind. ~ is a placeholder for a word, and ! for an integer from 0 to 255.
_PII_FORMATS = {
    EMAIL: "~@~.com|~.~##@~.~.org|~ @ ~.net|~ [at] ~ [dot] com|~(at)~.de|~.~ at ~ dot org",
    IP: f"!.!.!.!|2%%%:%%%:%%%%::%%%%|2%%%{':%%%%' * 7}|fe80::%%%:%%%%",
    CARD: "^###############|^### #### #### ####|^###-####-####-####|3### ###### #####",
    PHONE: (
        "+1 (###) ###-####|(^##) ###-####|^##-###-####|^##.###.####|+^# ## #### ####|+^##########|"
        "+^# # ## ## ## ##|0^ ## ## ## ##|0^## ######|0^#/#######|0^# #### ####|+^#-###-#######"
    ),
    SSN: "^##-##-####|^## ## ####",
    IBAN: "DE## #### #### #### #### ##|FR#########################|GB## BANK #### #### #### ##",
    SECRET: "|".join(
        ["%" * 40, "%" * 32, "*" * 24, "*" * 48, f"sk-{'*' * 32}", "*" * 9, "~##**"]
    ),
}

# Hard negatives: formats that are non-PII on their own, then those needing a keyword like "order".
_NON_PII_FORMATS = (
    "20##-0^-1#|1#.0^.20##|0^/2#/19##|20##-1#-0^ 1#:3#:4#|1#:2#:3#|19##-20##|^.###.###|^ ### ###|"
    "^#.###.###.###|^##.#####|0.########|^#.######|^ ## # ### ## #|^## ^## ^## ^## ^##|^.#.#|"
    "19## 19## 20## 20##|978-#-###-#####-#|1############|^######|^#######|^########|^#########|"
    f"^{'#' * 21}|~/~/20##/~-~-~|~_~_~_~_##|~ @ ^#.##|key: ~|"
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%"
)
_CONTEXTUAL_NON_PII_FORMATS = "|".join(
    [
        "^###############",
        "^##-###-####",
        "^###-####-####",
        "^##-##-####",
        "^.#.#.##",
        "%" * 40,
    ]
)

_CONTEXT_WORDS = 6


def generate_synthetic_examples(
    docs: DataFrame, examples: int = 8_000, sample_docs: int = 500
) -> DataFrame:
    """Generate approximately ``examples`` rows of ``text`` with ground-truth ``spans``.

    Context words come from at most ``sample_docs`` documents. An empty text is added to the sample,
    so a corpus with no words still produces examples.
    """
    sampled_docs = sample_bottom_k(
        docs.selectExpr("doc_id", "string(text) AS text"), "doc_id", sample_docs
    )
    distinct_texts, text_count = materialize_counted(
        sampled_docs.select("text").dropna().distinct()
    )
    examples_per_text = math.ceil(examples / (text_count + 1))
    arrow_schema = parse_arrow_schema(ANNOTATED_SCHEMA)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].to_pylist():
                words, rng = [word for word in text.split() if word.isalpha()], Random(
                    text
                )
                columns = zip(
                    *[_generate_example(words, rng) for _ in range(examples_per_text)],
                    strict=True,
                )
                yield pa.record_batch(list(map(list, columns)), schema=arrow_schema)

    contexts = distinct_texts.union(
        create_small_table(docs.sparkSession, [("",)], "text string")
    )
    return contexts.mapInArrow(generate_batches, ANNOTATED_SCHEMA)


def _generate_example(words: list[str], rng: Random) -> tuple[str, list[Span]]:
    """Insert one value, or several as in a list or table row, between a few context words."""
    position = rng.randrange(len(words) + 1)
    spans = []
    text = " ".join(words[max(position - _CONTEXT_WORDS, 0) : position])
    for _ in range(rng.choice([1, 1, 1, 2, 3])):
        kind, prefix, value = _generate_value(words, rng)
        text += f" {prefix}{value}"
        if kind:
            spans.append(Span(kind, len(text) - len(value), len(text)))
        text += '"' if prefix.endswith('"') else rng.choice(["", "", "", ".", ",", "!"])
    return " ".join([text, *words[position : position + _CONTEXT_WORDS]]), spans


def _generate_value(words: list[str], rng: Random) -> tuple[str | None, str, str]:
    """Return a random kind (None for non-PII), a keyword prefix (possibly empty) and a value."""
    kind = rng.choice(list(_PII_FORMATS)) if rng.random() < 0.5 else None
    if kind:
        value = _with_checksum(
            kind, _fill_random_format(_PII_FORMATS[kind], words, rng), rng
        )
        keywords = (
            CONTEXT_KEYWORDS[kind] if kind == SECRET or rng.random() < 0.4 else ""
        )
    else:
        needs_keyword = rng.random() < 0.3
        value = _fill_random_format(
            _CONTEXTUAL_NON_PII_FORMATS if needs_keyword else _NON_PII_FORMATS,
            words,
            rng,
        )
        keywords = (
            pii_candidates.NON_PII_KEYWORDS
            if needs_keyword or rng.random() < 0.2
            else ""
        )
    separators = [' = "', "=", ": ", '": "'] if kind == SECRET else [" ", ": ", " no. "]
    return (
        kind,
        rng.choice(keywords.split()) + rng.choice(separators) if keywords else "",
        value,
    )


def _fill_random_format(formats: str, words: list[str], rng: Random) -> str:
    """Fill in a random format, occasionally with few distinct digits to mimic round numbers."""
    alphabets = _PLACEHOLDER_ALPHABETS | {
        "#": rng.sample(string.digits, 2 if rng.random() < 0.2 else 10)
    }

    def fill_placeholder(symbol: str) -> str:
        if symbol == "~":
            return (rng.choice(words) if words else "name")[:16].lower()
        if symbol == "!":
            return str(rng.randrange(256))
        return rng.choice(alphabets.get(symbol, symbol))

    return "".join(map(fill_placeholder, rng.choice(formats.split("|"))))


def _with_checksum(kind: str, value: str, rng: Random) -> str:
    """Give most cards and IBANs a valid checksum. The rest simulate typos, which are still PII."""
    if rng.random() < 0.3:
        return value
    if kind == CARD:
        digits = "".join(filter(str.isdigit, value))
        return f"{value[:-1]}{-pii_candidates.luhn_checksum(digits[:-1] + '0') % 10}"
    if kind == IBAN:
        remainder = pii_candidates.iban_checksum(
            f"{value[:2]}00{value[4:]}".replace(" ", "")
        )
        return f"{value[:2]}{98 - remainder:02d}{value[4:]}"
    return value
