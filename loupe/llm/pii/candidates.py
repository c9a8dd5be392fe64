"""Candidate span generation and feature extraction for PII detection.

All patterns run in linear time and constant stack space: repetitions are possessive, and none starts in the middle of
another.
"""

from typing import NamedTuple

from loupe.functions.sql import literal, quote_identifier
from loupe.llm.pii.formulas import let, named_struct, prefix_scan

KINDS = ("email", "ip", "card", "phone")
_CONTEXT_CHARS = 32


class CandidatePattern(NamedTuple):
    """A regex for one PII kind. ``strict`` patterns match the standard format; ``needs`` names a cheap prefilter."""

    kind: str
    strict: bool
    needs: str
    pattern: str


_MAILBOX = "[A-Za-z0-9._%+-]"
_ANY_MAILBOX = r"[\p{L}0-9._%+-]"
_ANY_LABEL = r"[\p{L}0-9-]++"
_MASKED_AT = r" ?[\[({](?i:at)[\])}] ?"
_MASKED_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| dot )"
_PREFILTERS = {"at_sign": "@", "masked_at": r"[\[({](?i:at)[\])}]", "digit": "[0-9]"}
CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        True,
        "at_sign",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidatePattern("ip", True, "digit", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    CandidatePattern("card", True, "digit", r"[0-9](?:[\x20-]?[0-9])++"),
    CandidatePattern("phone", True, "digit", r"\+[0-9][\x20().0-9-]+[0-9]"),
    CandidatePattern(
        "email",
        False,
        "at_sign",
        rf"(?<!{_ANY_MAILBOX}){_ANY_MAILBOX}++ ?@ ?{_ANY_LABEL}(?:\.{_ANY_LABEL})*+",
    ),
    CandidatePattern(
        "email",
        False,
        "masked_at",
        rf"(?<![\w.+-])[\w.+-]++{_MASKED_AT}[\w-]++(?:{_MASKED_DOT}[\w-]++)++",
    ),
    CandidatePattern(
        "ip",
        False,
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]{0,2}+(?:(?:\.|\[\.\])[0-9]{1,3}+){3}(?![0-9])",
    ),
    CandidatePattern(
        "ip",
        False,
        "digit",
        r"[0-9A-Fa-f](?<![\w:].)[0-9A-Fa-f]{0,3}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
    ),
    CandidatePattern(
        "card",
        False,
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ ./_-]?[0-9]{4}){2}[ ./_-]?[0-9]{3,4}(?![0-9])",
    ),
    CandidatePattern(
        "phone",
        False,
        "digit",
        r"[+(0-9](?<![\w+].)[0-9](?:[ ./()-]{0,2}+[0-9]){5,14}+(?!\w)",
    ),
)

_DIGITS_EXPR = "regexp_replace(span.value, '[^0-9]', '')"
# The Luhn checksum doubles every second digit from the right; translate() maps a digit to the digit sum of its double.
_LUHN_EXPR = (
    f"aggregate(transform(split(reverse({_DIGITS_EXPR}), ''), (digit, place) -> "
    "try_cast(IF(place % 2 = 1, translate(digit, '0123456789', '0246813579'), digit) AS int)), "
    "0, (total, digit) -> total + coalesce(digit, 0)) % 10 = 0"
)
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Context keywords that indicate each PII kind, followed by keywords that indicate non-PII numbers.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|correo|courriel|kontakt",
    "ip": "ip|ipv6|host|server|client|address|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|dial|telefon|téléphone|teléfono",
}
_NON_PII_KEYWORDS = "order|invoice|isbn|version|build|serial|tracking|ticket|ref|total|price|date|section|token|id"


def _keyword_condition(keywords: str) -> str:
    return rf"lower(span.before) RLIKE r'(?<!\p{{L}})(?:{keywords})(?!\p{{L}})'"


# SQL feature expressions over a ``span`` struct: its kind, its value, and the text before and after it.
FEATURES = {
    **{f"is_{kind}": f"span.kind = '{kind}'" for kind in KINDS},
    "length": "length(span.value)",
    "n_digits": f"length({_DIGITS_EXPR})",
    "n_groups": "regexp_count(span.value, '[0-9A-Za-z]+')",
    "luhn": f"IF({_DIGITS_EXPR} RLIKE '^.{{13,19}}$', {_LUHN_EXPR}, false)",
    "issuer": "span.value RLIKE '^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)'",
    "octets": rf"replace(span.value, '[.]', '.') RLIKE r'^(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$'",
    "ipv6": "contains(span.value, '::') OR regexp_count(span.value, ':') = 7",
    "domain": r"span.value RLIKE r'(?i)(?:\.|dot\W{1,2})\p{L}{2,}$'",
    "dialling": r"span.value RLIKE r'^(?:\+|00|\(?0[1-9]|\([0-9]{3}\))|^[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}$'",
    "date": r"span.value RLIKE r'^(?:19|20)[0-9]{2}[ ./-]|^[0-9]{2}[./-][0-9]{2}[./-](?:19|20)[0-9]{2}'",
    "embedded": r"span.before RLIKE r'(?U)(?:\w|[0-9][ ./-])\z' OR span.after RLIKE r'(?U)^(?:\w|[ ./-][0-9])'",
    "own_cue": " OR ".join(
        f"span.kind = '{kind}' AND {_keyword_condition(keywords)}"
        for kind, keywords in _CONTEXT_KEYWORDS.items()
    ),
    "other_cue": _keyword_condition(_NON_PII_KEYWORDS),
}
_IS_STANDARD = f"""span.strict AND CASE span.kind
    WHEN 'ip' THEN {FEATURES["octets"]}
    WHEN 'card' THEN {FEATURES["luhn"]}
    WHEN 'phone' THEN {FEATURES["n_digits"]} >= 9 AND {FEATURES["n_digits"]} <= 15
    ELSE true END"""


def candidate_spans(text: str) -> str:
    """Build a SQL expression for the array of candidates ``(kind, start, end, standard, features...)`` in column ``text``.

    Offsets are in code points and ``end`` is exclusive. A span is ``standard`` if it matches a strict pattern and passes
    validation for its kind.
    """
    matches_by_prefilter = {
        name: ", ".join(_matches(p) for p in CANDIDATE_PATTERNS if p.needs == name)
        for name in _PREFILTERS
    }
    span_arrays = (
        f"IF(body RLIKE {literal(_PREFILTERS[name])}, concat({exprs}), array())"
        for name, exprs in matches_by_prefilter.items()
    )
    span_struct = named_struct(
        {name: f"span.{name}" for name in ("kind", "start", "end")}
        | {"standard": _IS_STANDARD}
        | {name: f"double({expr})" for name, expr in FEATURES.items()}
    )
    return let(
        "body",
        f"string({quote_identifier(text)})",
        f"transform(concat({', '.join(span_arrays)}), span -> {span_struct})",
    )


def _matches(candidate_pattern: CandidatePattern) -> str:
    """Build a SQL expression for the leftmost non-overlapping matches in ``body``.

    Offsets are computed as a prefix sum over the lengths of the matches and the gaps between them.
    """
    pattern = literal(candidate_pattern.pattern)
    span_fields = {
        "kind": literal(candidate_pattern.kind),
        "strict": literal(candidate_pattern.strict),
        "value": "found[i]",
        "start": "stop - length(found[i])",
        "end": "stop",
        "before": f"substring(concat_ws('', get(found, i - 1), gaps[i]), -{_CONTEXT_CHARS})",
        "after": "substring(concat_ws('', gaps[i + 1], get(found, i + 1)), 1, 2)",
    }
    end_offsets = prefix_scan(
        "try_add", "transform(found, (one, i) -> length(gaps[i]) + length(one))"
    )
    spans = let(
        "gaps",
        f"split(body, {pattern})",
        f"transform({end_offsets}, (stop, i) -> {named_struct(span_fields)})",
    )
    return let(
        "found",
        f"regexp_extract_all(body, {pattern}, 0)",
        f"IF(size(found) > 0, {spans}, array())",
    )
