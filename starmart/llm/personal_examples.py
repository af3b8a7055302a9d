"""Generate labelled training examples for the PII detector when no annotated text is available.

Random values in PII formats, along with non-PII hard negatives, are inserted into corpus excerpts. All values are
synthetic, so training never uses real personal data.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.documents import (
    sample_excerpt,
    select_document_columns,
    hash_to_unit_interval,
)
from starmart.llm.personal_spans import (
    PREFILTER_PATTERN,
    Span,
    iban_remainder,
    luhn_remainder,
)

Example = tuple[str, Sequence[Span]]


class ValueFormat(NamedTuple):
    """Pipe-delimited value templates (``shapes``) and prefixes (``leads``) for one PII kind (None for non-PII)."""

    kind: str | None
    shapes: str
    leads: str


# Each placeholder in a template is replaced with one random character from its alphabet.
ALPHABETS = {
    "#": string.digits,
    "%": "123456789",
    "~": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
FORMATS = [
    ValueFormat(
        "email",
        "???.??##@????.org|?????[at]????[dot]com|??? (at) ????.net|??é?@??ü?.de",
        "||mail |contact: ",
    ),
    ValueFormat(
        "ip",
        "1##.%#.1##.%|%#[.]1##[.]%[.]%#|2~~~:~~~:~~~~::~~~~:~~|2~~~" + ":~~~~" * 7,
        "||IP |host |login from ",
    ),
    ValueFormat(
        "card",
        "################|#### #### #### ####|####-####-####-####|3### ###### #####",
        "|||card |Visa: ",
    ),
    ValueFormat("card", "################", "|||paid with "),
    ValueFormat(
        "phone",
        "(%##) ###-####|%##-###-####|%##.###.####|+1 (###) ###-####|+%# ### #######",
        "||call |Tel. ",
    ),
    ValueFormat("phone", "0%# #### ####|0% ## ## ## ##|0%##/#######", "|phone |fax: "),
    ValueFormat("phone", "%##-####|%#########", "call |phone: |mobile "),
    ValueFormat("national_id", "%##-##-####", "|SSN |social security no. "),
    ValueFormat("national_id", "%## ## ####|%########", "SSN |SSN: "),
    ValueFormat(
        "iban",
        "DE00 #### #### #### #### ##|GB00^^^^##############|ES00####################",
        "|IBAN |account ",
    ),
    ValueFormat(
        "secret",
        "|".join(["~" * 32, "~" * 40, "#" + "*" * 23]),
        'token = "|api_key=|Bearer |password: |secret ',
    ),
    ValueFormat(
        "secret",
        "|".join(["??_#" + "*" * 30, "^^^^#^^#^^^^^^#^^^^^", "#" + "*" * 39]),
        '|key: |token = "',
    ),
    ValueFormat(
        None,
        "20##-0%-1#|1#.0%.19##|0%/2#/20##|19##-20##|1#:3#:4#|20##-0%-2# 1#:2#",
        "||date: ",
    ),
    ValueFormat(
        None,
        "% ### ###|%#.###.###|%.########|%######|%########|%#########|%## %# %## %#",
        "|||total |price ",
    ),
    ValueFormat(
        None,
        "978-#-###-#####-#|978##########|1############|%##-%###",
        "|ISBN |timestamp |pages ",
    ),
    ValueFormat(
        None,
        "################|###-###-####|###-##-####|####-####-####-####",
        "order |tracking no. |serial |ref ",
    ),
    ValueFormat(
        None, "%.#.%#.9##|%#.#.3##.%|%@%.##|^^##############", "|version |build "
    ),
    ValueFormat(
        None, "|".join(["~" * 32, "~" * 40, "~" * 64]), "|commit |checksum: |sha "
    ),
    ValueFormat(
        None,
        "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~|?????/20##/??????-?????|??????_??????_v#_????",
        "|see ",
    ),
]
EXCERPT_CHARS = 120


def generate_examples(
    docs: DataFrame, num_examples: int = 6000, seed: int = 0
) -> list[Example]:
    """Generate ``num_examples`` examples, using at most that many excerpts of ``docs`` as context."""
    texts_df = select_document_columns(docs, "doc_id", "text").withColumn(
        "draw", hash_to_unit_interval(F.lit(seed), "doc_id")
    )
    sampled_df = texts_df.filter(
        F.col("draw") * docs.count() < 2 * num_examples
    ).select("draw", sample_excerpt(EXCERPT_CHARS).alias("text"))
    excerpts = [
        row.text
        for row in sampled_df.dropna()
        .orderBy("draw", "text")
        .limit(num_examples)
        .collect()
    ]
    # Skip excerpts that may already contain PII, since they would be mislabelled.
    contexts = [text for text in excerpts if not PREFILTER_PATTERN.search(text)] or [""]
    rng = Random(seed)
    return [_generate_example(rng, rng.choice(contexts)) for _ in range(num_examples)]


def _generate_example(rng: Random, context: str) -> Example:
    insert_pos = context.rfind(" ", 0, rng.randint(0, len(context))) + 1
    text, spans = context[:insert_pos], []
    for kind, templates, prefixes in rng.choices(FORMATS, k=rng.choice([1, 1, 1, 2])):
        prefix, template = rng.choice(prefixes.split("|")), rng.choice(
            templates.split("|")
        )
        value = _with_check_digits(
            rng,
            kind,
            "".join(rng.choice(ALPHABETS.get(char, char)) for char in template),
        )
        text += prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + (
            '" ' if prefix.endswith('"') else rng.choice([" ", " ", ". ", ", ", "\n"])
        )
    return text + context[insert_pos:], spans


def _with_check_digits(rng: Random, kind: str | None, value: str) -> str:
    """Set valid check digits on all IBANs but only half of the cards, since a mistyped card is nearly as sensitive."""
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    if kind == "card" and rng.random() < 0.5:
        return value[:-1] + str(
            -luhn_remainder("".join(filter(str.isdigit, value[:-1])) + "0") % 10
        )
    return value
