"""Brute-force reference implementations of the corpus operators, shared by the operator and job tests."""

import re
from collections import Counter

import xxhash


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


STANDARD_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_standard_pii_spans(text: str | None) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in STANDARD_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def remove_duplicate_substrings(rows, min_length: int) -> dict:
    """Remove every occurrence of any repeated substring of at least ``min_length`` bytes.

    Returns a mapping from key to ``(remaining bytes, removed spans, total byte count, removed byte count)``.
    """
    texts = {key: (text or "").encode() for key, text in rows}
    counts = Counter(
        data[i : i + min_length]
        for data in texts.values()
        for i in range(len(data) - min_length + 1)
    )
    results = {}
    for key, data in texts.items():
        mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                mask[i : i + min_length] = b"\x01" * min_length
        spans = [match.span() for match in re.finditer(b"\x01+", mask)]
        results[key] = (
            bytes(byte for byte, removed in zip(data, mask) if not removed),
            spans,
            len(data),
            sum(mask),
        )
    return results
