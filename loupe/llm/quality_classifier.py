"""Document quality classifier: an SVM with naive Bayes features (NBSVM, Wang and Manning 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is scaled by the log
ratio of its frequency in good and bad documents, counted over all labelled rows. The SVM is trained on a bounded
sample by dual coordinate descent (Hsieh et al. 2008), and Platt scaling converts its margin to a probability.
"""

import string
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, exp

from loupe.functions.sql import as_column
from loupe.llm.arrays import hash_to_buckets, run_start_mask, hash_pair
from loupe.llm.bucket_counts import count_buckets
from loupe.llm.texts import WHITESPACE, map_texts, text_or_empty
from loupe.runtime import create_local_table, ensure_min_partitions
from loupe.scratch import stored

# One of these folds is held out from the n-gram counts and SVM training, so calibration uses unseen rows.
_CALIBRATION_FOLDS = 5
_MIN_CALIBRATION_ROWS = 5
_MAX_EPOCHS = 100
_TOLERANCE = 0.05
_NEWTON_STEPS = 50

# Maps each byte to its character class: lowercase (including non-ASCII), uppercase, digit, or zero for whitespace.
_CHAR_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
_CHAR_SHAPE_TABLE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_CHAR_SHAPE_TABLE[list(string.ascii_uppercase.encode())] = ord("A")
_CHAR_SHAPE_TABLE[[0, *string.digits.encode()]] = ord("0")
_CHAR_SHAPE_TABLE[list(WHITESPACE.encode())] = 0


@dataclass(frozen=True)
class QualityModel:
    """Log-count ``ratios`` and SVM ``weights`` per hashed n-gram, plus the Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or overwrite the ``score`` column with the probability that the text is good quality.

        NULL, empty and blank texts have no features and all get the same score. Duplicate rows are each scored, and
        empty input produces empty output.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(
            (self.ratios, self.weights)
        )
        bits = len(self.ratios).bit_length() - 1

        def compute_margin(data: bytes) -> float:
            ratios, weights = broadcast_params.value
            features = ngram_indicators(data, bits)
            return float(_scale_features(features, ratios) @ weights[features])

        logit = self.slope * map_texts(text, compute_margin, "double") + self.intercept
        return ensure_min_partitions(docs).withColumn("score", 1 / (1 + exp(-logit)))


def fit_quality_model(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "quality",
    bits: int = 20,
    cost: float = 1.0,
    max_rows: int = 10_000,
    max_bytes: int = 48 << 20,
    seed: int = 42,
) -> QualityModel:
    """Train a quality model on rows labelled 1 (good) or 0 (bad). Other labels, including NULL, are ignored.

    The SVM and the sigmoid are fitted on a uniform sample of distinct rows, limited to ``max_rows`` rows and
    ``max_bytes`` of text. Duplicate rows affect only the log-count ratios. With a single class or no rows, every text
    gets the same score: the smoothed fraction of good rows. The model is independent of row order and partitioning.
    """
    df = labelled_df.select(
        text_or_empty(text).alias("text"),
        as_column(label).try_cast("double").alias("label"),
    )
    df = df.filter("label IN (0, 1)").selectExpr(
        "text",
        "label = 1 AS good",
        "octet_length(text) AS bytes",
        f"xxhash64({seed}, text, label) AS draw",
        f"pmod(xxhash64(text, {seed}), {_CALIBRATION_FOLDS}) = 0 AS unseen",
    )
    df = stored(df, "labelled-texts")
    featurize = partial(ngram_indicators, bits=bits)
    class_dfs = (
        df.filter("NOT unseen").filter(condition) for condition in ("good", "NOT good")
    )
    ratios = log_count_ratios(
        *(count_buckets(class_df, "text", featurize, bits) for class_df in class_dfs)
    )

    sample_df = _bounded_sample(df, max_rows, max_bytes)
    sample_df = sample_df.select(
        "draw",
        "good",
        "unseen",
        map_texts("text", featurize, "array<int>").alias("features"),
    )
    table = sample_df.toArrow().sort_by("draw")
    labels, held_out = (
        table[name].to_numpy().astype(bool) for name in ("good", "unseen")
    )
    vectors = [
        (features, _scale_features(features, ratios))
        for features in table["features"].to_numpy()
    ]
    train_rows = np.flatnonzero(~held_out)
    weights = dual_coordinate_descent(
        [vectors[row] for row in train_rows],
        labels[train_rows],
        len(ratios),
        cost,
        seed,
    )
    margins = np.array([values @ weights[features] for features, values in vectors])
    if min(labels[held_out].sum(), (~labels[held_out]).sum()) >= _MIN_CALIBRATION_ROWS:
        margins = margins[held_out]
        labels = labels[held_out]
    return QualityModel(ratios, weights, *fit_sigmoid(margins, labels))


def ngram_indicators(text: bytes, bits: int) -> np.ndarray:
    """Return the distinct hash buckets of a text's word 1- and 2-grams and word-shape 1- to 3-grams.

    A word's shape encodes the character classes of its first and last bytes, and whether it repeats the previous
    word. Word n-grams hash to the lower half of the buckets and shape n-grams to the upper half.
    """
    word_hashes = np.fromiter(map(zlib.crc32, text.split()), np.uint64)
    char_classes = _CHAR_SHAPE_TABLE[np.frombuffer(b" " + text + b" ", np.uint8)]
    bounds = np.flatnonzero(np.diff(char_classes > 0))
    shapes = (
        char_classes[bounds[::2] + 1].astype(np.uint64) << 40
        | char_classes[bounds[1::2]].astype(np.uint64) << 32
    )
    shapes[1:] |= word_hashes[1:] == word_hashes[:-1]
    shape_bigrams = hash_pair(shapes[:-1], shapes[1:])
    word_ngrams = np.concatenate(
        [word_hashes, hash_pair(word_hashes[:-1], word_hashes[1:])]
    )
    shape_ngrams = np.concatenate(
        [shapes, shape_bigrams, hash_pair(shape_bigrams[:-1], shapes[2:])]
    )
    halves = [
        hash_to_buckets(word_ngrams, bits - 1),
        hash_to_buckets(shape_ngrams, bits - 1) + (1 << bits - 1),
    ]
    buckets = np.sort(np.concatenate(halves, dtype=np.int32))
    return buckets[run_start_mask(buckets)]


def log_count_ratios(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Return the log ratio of each bucket's relative frequency in the good class to that in the bad class.

    Each class is smoothed in proportion to its size, so an unseen n-gram favours neither class.
    """
    min_total = min(good.sum(), bad.sum())
    if not min_total:
        return np.zeros(len(good), np.float32)
    return np.log(
        (good / good.sum() + 1 / min_total) / (bad / bad.sum() + 1 / min_total)
    ).astype(np.float32)


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    seed: int,
) -> np.ndarray:
    """Train a linear SVM on sparse ``(indices, values)`` rows, minimising ``||w||^2 / 2 + cost * hinge loss``.

    Returns ``n_features + 1`` weights, the last of which is the bias.
    """
    weights = np.zeros(n_features + 1)
    duals = np.zeros(len(vectors))
    signs = np.where(labels, 1.0, -1.0)
    hessian_diag = [values @ values + 1 for _, values in vectors]
    permute = np.random.default_rng(seed).permutation
    for _ in range(_MAX_EPOCHS):
        max_grad = 0.0
        for row in permute(len(vectors)):
            indices, values = vectors[row]
            gradient = signs[row] * (values @ weights.take(indices) + weights[-1]) - 1
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if dual != duals[row]:
                step, duals[row], max_grad = (
                    (dual - duals[row]) * signs[row],
                    dual,
                    max(max_grad, abs(gradient)),
                )
                weights[indices] += step * values
                weights[-1] += step
        if max_grad < _TOLERANCE:
            break
    return weights


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept for Platt scaling. Smoothed targets keep them finite on separable data."""
    n_good = int(labels.sum())
    n_bad = int((~labels).sum())
    coefs = np.array([0.0, np.log((n_good + 1) / (n_bad + 1))])
    if n_good and n_bad:
        targets = np.where(labels, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
        design = np.column_stack([margins, np.ones(len(margins))])
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(design @ coefs / 2)) / 2
            step = (
                np.linalg.pinv(design.T * (probs * (1 - probs)) @ design)
                @ design.T
                @ (targets - probs)
            )
            coefs += step / max(1.0, np.abs(design @ step).max())
    return float(coefs[0]), float(coefs[1])


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return the features' log-count ratios, with the word and shape halves each clipped to unit L2 norm.

    This keeps long texts from outweighing short ones, and the many word features from dominating the few shape ones.
    """
    values = ratios[features]
    shape_start = np.searchsorted(features, len(ratios) // 2)
    for half in (values[:shape_start], values[shape_start:]):
        half /= max(np.linalg.norm(half), 1)
    return values


def _bounded_sample(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample distinct rows in ascending ``draw`` order, within both limits. Only the sampled texts are shuffled."""
    selected, remaining_bytes = [], max_bytes
    for draw, size in (
        df.select("draw", "bytes").distinct().orderBy("draw").limit(max_rows).collect()
    ):
        if size <= remaining_bytes:
            selected.append((draw,))
            remaining_bytes -= size
    sample_keys_df = create_local_table(df.sparkSession, selected, "draw long")
    return df.join(broadcast(sample_keys_df), "draw").dropDuplicates(["draw"])
