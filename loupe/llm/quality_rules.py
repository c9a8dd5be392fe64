"""Rule-based quality filtering using text statistics and a likelihood ratio of trusted text to the raw corpus.

Both corpora are modelled as multinomials over hashed byte n-grams, counted over all their documents. A document's
score is the mean log ratio of its n-grams. Text similar to the trusted corpus scores slightly above zero. Text made
of n-grams found only in the raw corpus, such as markup, navigation menus or all-caps text, scores far below zero.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loupe.llm.arrays import hash_to_buckets, sliding_uint64
from loupe.llm.bucket_counts import count_buckets
from loupe.llm.texts import WHITESPACE, map_texts
from loupe.runtime import ensure_min_partitions

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
# Bytes excluded when counting word characters: ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = WHITESPACE.encode() + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and n-gram model settings for the quality filter.

    A document needs at least ``min_words`` words, of which at most ``max_repeat_percent`` percent may fall in a
    repeated sequence of ``repeat_window`` words. Its score must be at least ``min_log_ratio``. The default allows its
    n-grams to be 30% less likely (by geometric mean) in trusted text than in the raw corpus. N-grams are ``ngram``
    bytes long, up to 8, and are hashed to ``bits`` bits. The trusted model is interpolated with the raw model, which
    has weight ``smoothing``, to bound the penalty for a single unseen n-gram.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.35
    ngram: int = 3
    bits: int = 18
    smoothing: float = 0.05

    def buckets(self, text: bytes) -> np.ndarray:
        """Return the hash bucket of each byte n-gram in the text."""
        ngrams = sliding_uint64(text)[: max(len(text) - self.ngram + 1, 0)]
        return hash_to_buckets(ngrams & np.uint64((1 << 8 * self.ngram) - 1), self.bits)


def apply_quality_rules(
    docs: DataFrame,
    trusted_df: DataFrame,
    text: str = "text",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate the quality rules on each document, using ``docs`` as the raw corpus and ``trusted_df`` as the target.

    Adds the :func:`text_counts` columns, ``base_failed`` (too short or too repetitive), ``log_ratio`` and ``kept``.
    The score threshold is inclusive. NULL and empty texts have zero counts, score 0 and fail as too short. If there
    is no trusted text, all scores are 0 and only the count-based rules apply. Duplicate rows all contribute to the
    models and get the same result. Existing columns with the output names are overwritten, and empty input produces
    empty output.
    """
    target, raw = (
        count_buckets(corpus_df, text, rules.buckets, rules.bits)
        for corpus_df in (trusted_df, docs)
    )
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(
        log_ratios(target, raw, rules.smoothing)
    )

    def compute_stats(data: bytes) -> tuple:
        ngram_ratios = broadcast_ratios.value[rules.buckets(data)]
        return *text_counts(data, rules.repeat_window), (
            ngram_ratios.mean() if len(ngram_ratios) else 0.0
        )

    stats = map_texts(
        text,
        compute_stats,
        ", ".join([*(f"{name} long" for name in COUNT_COLUMNS), "log_ratio double"]),
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        ensure_min_partitions(docs)
        .withColumns({name: stats[name] for name in (*COUNT_COLUMNS, "log_ratio")})
        .withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("log_ratio") >= rules.min_log_ratio)
        )
    )


def log_ratios(target: np.ndarray, raw: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of each bucket's smoothed target probability to its raw corpus probability."""
    if not target.any():
        return np.zeros(len(raw))
    ratio = (target / target.sum()) * (raw.sum() / np.maximum(raw, 1))
    return np.log((1 - smoothing) * ratio + smoothing)


def text_counts(text: bytes, window: int) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, non-blank lines that duplicate an earlier line, and repeated words.

    A word is repeated if it falls in a sequence of ``window`` words that occurs more than once in the text. The first
    occurrence also counts.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words, window),
    )


def _count_repeated_words(words: list[bytes], window: int) -> int:
    ngrams = list(zip(*(words[start:] for start in range(window))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = np.flatnonzero([counts[ngram] > 1 for ngram in ngrams])
    return window + int(np.minimum(np.diff(starts), window).sum())
