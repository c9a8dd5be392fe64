"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

from tests.helpers import table

SYLLABLES = "ba re mi to lu san ker vo ni dal pe sti or en gru fa wen ix ho ce".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply random single-character insertions, deletions and substitutions to ``text``."""
    rng = random.Random(seed)
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        inserted, num_deleted = rng.choice((("Q", 0), ("", 1), ("Q", 1)))
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


def create_documents_df(spark, rows, clashing: Iterable[str] = ()):
    """Create a DataFrame from ``(doc_id, text)`` rows.

    ``clashing`` names extra string columns to add, for testing collisions with an operator's own column names.
    """
    docs_df = table(spark, "doc_id long, text string", *rows)
    return docs_df.selectExpr("*", *(f"'extra' AS `{name}`" for name in clashing))


def connected_components(nodes: Iterable[Hashable], has_edge: Callable) -> dict:
    """Map each node to the set of nodes in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
