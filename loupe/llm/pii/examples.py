"""Synthetic training sentences for teams without their own labeled data. All values are randomly generated."""

import json
import random
import re
import string
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from loupe.llm.pii.model import SpanModel, fit_span_model
from loupe.scratch import stored

# Placeholders: 9 is a digit, h a hex digit, w a word, L a valid Luhn check digit and X an invalid one.
# Formats that are PII in any context.
_PII_FORMATS = {
    "email": (
        "w.w@w.com",
        "wé.99@w9.w.org",
        "öw@w.de",
        "w [at] w [dot] com",
        "w.w(at)w.net",
        "w @ w.org",
    ),
    "ip": (
        "199.99.9.199",
        "99[.]199[.]9[.]99",
        "2001:hhh::hhhh:9",
        "2hhh:hhhh:hh:hhhh:h:hhhh:hhh:hhhh",
    ),
    "card": (
        "4999 9999 9999 999L",
        "5199.9999.9999.999L",
        "499999999999999L",
        "4999/9999/9999/999L",
    ),
    "phone": (
        "+1 (999) 999-9999",
        "+49 99 9999999",
        "(999) 999-9999",
        "999-999-9999",
        "0049 999 999999",
    ),
}
# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_FORMATS = {
    "card": ("4999 9999 9999 999X", "529999999999999X"),
    "phone": ("9999999999", "999 9999", "999-9999", "099 9999 9999", "99 99 99 99 99"),
}
# Hard negatives: formats that resemble PII but are not.
_NON_PII_FORMATS = (
    "2019-09-19",
    "19.09.2019",
    "1999-2019",
    "19:59:59",
    "hh:hh:hh:hh:h9:hh",
    "9 999 999",
    "9 9 99 9 9 9 99 9 9 9 9 99 9 9 9 9 9 9 9 9",
    "99.999.999",
    "9.9999999",
    "9.499.9.799",
    "978-9-99-999999-9",
    "999999999999999X",
    "99999999",
    "w@w",
    "w @ 99",
    "hhhh9999999999hhhhhhhh",
)
_PII_PREFIXES = {
    "email": ("email", "write to", "contact:", "Kontakt"),
    "ip": ("IP", "login from", "client address", "host"),
    "card": ("card", "credit card no.", "Visa:", "tarjeta"),
    "phone": ("call", "phone:", "Tel.", "mobile number", "call me at"),
}
_NON_PII_PREFIXES = (
    "order",
    "invoice no.",
    "serial:",
    "tracking number",
    "total",
    "id =",
)
_FILLER_WORDS = (
    "the",
    "and",
    "of",
    "with",
    "it was",
    "see",
    "und",
    "der",
    "pour",
    "que",
    "here:",
    "then,",
    "99",
    "ok.",
)


@lru_cache(maxsize=1)
def seed_model(spark: SparkSession) -> SpanModel:
    """Fit a model on :func:`seed_examples`. The result is deterministic, so it is cached for the session."""
    return fit_span_model(seed_examples(spark))


def seed_examples(spark: SparkSession, count: int = 4000, seed: int = 42) -> DataFrame:
    """Generate ``count`` sentences as ``(doc_id, text, spans)``, each containing one PII value or hard negative."""
    rng = random.Random(seed)
    examples_json = json.dumps(
        [{"doc_id": doc_id, **_generate_sentence(rng)} for doc_id in range(count)]
    )
    schema = "array<struct<doc_id: long, text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
    return stored(
        spark.range(1, numPartitions=1).select(
            inline(from_json(lit(examples_json), schema))
        ),
        "seed-examples",
    )


def _generate_sentence(rng: random.Random) -> dict:
    """Generate a ``text`` containing one value, which is labeled in ``spans`` only if it is PII."""
    case_draw = rng.random()
    prefix = rng.choice(("", "", *_NON_PII_PREFIXES))
    if case_draw < 0.4:
        kind = rng.choice(list(_PII_FORMATS))
        template = rng.choice(_PII_FORMATS[kind])
        prefix = rng.choice(("", rng.choice(_PII_PREFIXES[kind])))
    elif case_draw < 0.7:
        kind = rng.choice(list(_AMBIGUOUS_FORMATS))
        template = rng.choice(_AMBIGUOUS_FORMATS[kind])
        kind, prefix = (
            (kind, rng.choice(_PII_PREFIXES[kind]))
            if case_draw < 0.55
            else ("", rng.choice(("", prefix)))
        )
    else:
        kind = ""
        template = rng.choice(_NON_PII_FORMATS)
        prefix = rng.choice(("", prefix))
    before = (
        " ".join(filter(None, (rng.choice(_FILLER_WORDS), _random_word(rng), prefix)))
        + " "
    )
    value = _fill_template(template, rng)
    after = f"{rng.choice(('', '', '.', ','))} {_random_word(rng)} {rng.choice(_FILLER_WORDS)}"
    span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
    return {"text": before + value + after, "spans": [span] if kind else []}


def _fill_template(template: str, rng: random.Random) -> str:
    alphabets = {"9": string.digits, "h": "0123456789abcdef"}
    value = re.sub(
        "[9hw]",
        lambda match: (
            _random_word(rng) if match[0] == "w" else rng.choice(alphabets[match[0]])
        ),
        template,
    )
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return value.replace("L", str(-luhn_sum % 10)).replace(
        "X", str((rng.randint(1, 9) - luhn_sum) % 10)
    )


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
