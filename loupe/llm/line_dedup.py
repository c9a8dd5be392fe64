"""Fuzzy line deduplication with MinHash LSH, using only DataFrame operations.

Exact duplicates are removed first, so even a line that makes up a third of the corpus becomes a single row. Distinct
lines whose MinHash signatures agree in a band share a bucket, and are joined by an edge if the exact Jaccard similarity
of their character shingles meets the threshold. The result is the connected components of all such edges, computed
without expanding buckets into all pairs: each member is compared with one pivot, and only members outside the pivot's
component are compared with the rest, stopping at the first match in each component. Comparing shingle sets is
expensive, so per-line bitmaps first prune the pairs that cannot meet the threshold.
"""

import random
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    min_by,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from loupe.llm.components import attach_root, union_find
from loupe.llm.texts import (
    attach_results,
    bind_once,
    document_key,
    has_word,
    text_or_empty,
)
from loupe.scratch import stored, stored_briefly

# Shingle in UTF-16, where each shingle has a fixed byte offset. UTF-8 would need a scan of the line per shingle.
_UTF16_EXPR = "coalesce(encode(line, 'UTF-16LE'), X'') AS utf16"
_SHINGLES_PER_ROW = 16
# The MinHash functions cycle through these left shifts of the shingle hash, which makes their orderings independent.
_HASH_SHIFTS = (0, 12, 24, 36, 48)
_BITMAP_WORDS = 16
# A line with more shingles than this counts as multiple lines toward the tile size.
_SHINGLES_PER_SLOT = 512
# Floating-point tolerance, so that products such as 0.8 * 35 do not round to the wrong side of an integer.
_EPSILON = 1e-9


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and LSH parameters for near-duplicate line detection.

    Lines are compared without normalization, as sets of shingles of ``shingle`` characters; shorter lines only match
    exact duplicates. Characters above U+FFFF count as two. A pair with similarity ``s`` is found with a probability of
    about ``1 - (1 - s**rows)**bands``: by default 99% at the threshold and 99.99% at 0.9. Each task compares at most
    about ``tile`` lines of a bucket with ``tile`` others, and fewer if the lines are long.
    """

    threshold: float = 0.8
    shingle: int = 5
    bands: int = 13
    rows: int = 5
    seed: int = 42
    tile: int = 2048


def dedup_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: LineSimilarity = LineSimilarity(),
) -> DataFrame:
    """Remove near-duplicate lines, keeping each cluster's first occurrence in the document with the smallest id.

    Adds ``kept_text``, ``n_lines`` and ``n_removed``. Text is split on ``\\n``. Lines without a word are treated as
    formatting: they are always kept and never counted. A NULL or empty text therefore has no lines and an empty
    ``kept_text``. Duplicate rows count as one document and all keep the same lines; a NULL id sorts first. Existing
    columns with the output names are overwritten, and empty input returns an empty DataFrame.
    """
    doc_key = document_key(key, text)
    lines = split(text_or_empty(text), "\n")
    distinct_lines = _distinct_lines(
        docs.select(doc_key.alias("document"), lines.alias("lines"))
    )
    members = _bucket_members(distinct_lines, similarity)
    candidates = stored(
        _filter_lines_by_node(distinct_lines, members), "candidate-lines"
    )
    forest = _cluster_lines(members, candidates.select("node", "line"), similarity)
    duplicates = _duplicate_line_positions(candidates.select("node", "place"), forest)
    positions = distinct_lines.selectExpr("place.*", "false AS later").union(
        duplicates.selectExpr("place.*", "true AS later")
    )
    line_nos_expr = "array_except(collect_list(line_no), collect_list(IF(later, line_no, NULL))) AS line_nos"
    kept_by_document = positions.groupBy("document").agg(expr(line_nos_expr))

    def build_result_columns(result: Column) -> dict[str, Column]:
        kept_line_nos = coalesce(result["line_nos"], array().cast("array<int>"))
        return {
            "kept_text": bind_once(
                lines, lambda doc_lines: _rebuild_document(doc_lines, kept_line_nos)
            )
        }

    with_results = attach_results(docs, doc_key, kept_by_document, build_result_columns)
    return with_results.withColumns(
        {name: col("kept_text")[name] for name in ("kept_text", "n_lines", "n_removed")}
    )


def _rebuild_document(lines: Column, first: Column) -> Column:
    """Build the ``(kept_text, n_lines, n_removed)`` struct, keeping blank lines and the line numbers in ``first``."""
    blank_line_nos = F.filter(
        sequence(lit(0), size(lines) - 1), lambda i: ~has_word(lines[i])
    )
    kept_lines = transform(
        sort_array(concat(first, blank_line_nos)), lambda i: lines[i]
    )
    n_lines = (size(lines) - size(blank_line_nos)).cast("long")
    return struct(
        concat_ws("\n", kept_lines).alias("kept_text"),
        n_lines.alias("n_lines"),
        (n_lines - size(first)).alias("n_removed"),
    )


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct ``line``, its first position (``place``) and a ``node`` id, lower for frequent lines."""
    lines = docs.select("document", posexplode_outer("lines").alias("line_no", "line"))
    distinct_lines = (
        lines.filter(has_word(col("line")))
        .groupBy("line")
        .agg(
            count("*").alias("copies"),
            F.min(struct("document", "line_no")).alias("place"),
        )
    )
    node_expr = (
        "monotonically_increasing_id() - shiftleft(floor(log2(copies)), 57) AS node"
    )
    return stored(
        distinct_lines.selectExpr("line", "place", node_expr), "distinct-lines"
    )


def _duplicate_line_positions(positions: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the position (``place``) of every line except the earliest in each connected component."""
    members = forest.unionByName(
        forest.selectExpr("root AS node", "root").distinct()
    ).join(positions, "node")
    members = stored(members, "line-components")
    first_nodes = members.groupBy("root").agg(min_by("node", "place").alias("node"))
    return members.join(first_nodes, "node", "left_anti").select("place")


def _filter_lines_by_node(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep the lines whose ``node`` is in ``nodes``, using a shuffle hash join to avoid sorting the text."""
    return lines.join(
        nodes.select("node").distinct().hint("shuffle_hash"), "node", "left_semi"
    )


def _cluster_lines(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    bitmaps = stored(_presence_bitmaps(texts, similarity.shingle), "line-bitmaps")
    non_pivots = members.filter("node != pivot")
    forest = union_find(
        _verified(
            _pivot_candidate_pairs(non_pivots, bitmaps, similarity), texts, similarity
        )
    )
    with_roots = attach_root(
        attach_root(non_pivots.filter("size > 2"), "node", forest, "root"),
        "pivot",
        forest,
        "main_root",
    )
    with_roots = stored(
        with_roots.selectExpr("bucket", "node", "root", "root != main_root AS stray"),
        "rooted-members",
    )
    return union_find(
        _cross_component_edges(
            _assign_tiles(with_roots, bitmaps, similarity.tile),
            bitmaps,
            texts,
            similarity,
        ),
        forest,
    )


def _bucket_members(distinct_lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return ``(bucket, node, size, pivot)`` for each member of an LSH bucket with more than one line.

    The pivot is one of the most frequent lines, since the other lines are most likely to be variants of those.
    """
    with stored_briefly(
        _band_buckets(distinct_lines, similarity), "line-bands"
    ) as line_buckets:
        entries = line_buckets.select("node", explode("buckets").alias("bucket"))
        bucket_sizes = entries.groupBy("bucket").agg(
            count("*").alias("size"), F.min("node").alias("pivot")
        )
        shared_buckets = stored(bucket_sizes.filter("size > 1"), "shared-buckets")
        return stored(
            entries.join(shared_buckets.hint("shuffle_hash"), "bucket"),
            "bucket-members",
        )


def _band_buckets(distinct_lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return ``(node, buckets)``. Each MinHash orders shingles by a subset of their hash bits XOR a random mask.

    Lines are repartitioned by node first so that the signatures, which are larger than most lines, are never shuffled.
    """
    rng = random.Random(similarity.seed)

    def minhash_expr(index: int) -> str:
        shift = _HASH_SHIFTS[index % len(_HASH_SHIFTS)]
        mask = rng.getrandbits(64) - (1 << 63)
        values = (
            f"shiftleft(hash_{i} ^ {mask >> shift}L, {shift})"
            for i in range(_SHINGLES_PER_ROW)
        )
        return f"min(least({', '.join(values)}))"

    signature = [
        minhash_expr(index) for index in range(similarity.bands * similarity.rows)
    ]
    bands = (
        f"xxhash64({band}, {', '.join(rows)})"
        for band, rows in enumerate(batched(signature, similarity.rows))
    )
    hashes = _explode_shingles(distinct_lines.repartition("node"), similarity.shingle)
    return hashes.groupBy("node").agg(expr(f"array({', '.join(bands)}) AS buckets"))


def _explode_shingles(lines: DataFrame, length: int) -> DataFrame:
    """Explode each line into shingle hashes, batched several per row to amortize the aggregation cost.

    These rows exist only inside one whole-stage codegen loop. A line's last row is padded with its last shingle.
    ``n_shingles`` is the shingle count of the whole line, including duplicates.
    """
    encoded = lines.selectExpr("node", _UTF16_EXPR).selectExpr(
        "*", f"length(utf16) - {2 * length - 1} AS last"
    )
    offsets = f"explode(IF(last > 0, sequence(1, last, {2 * _SHINGLES_PER_ROW}), NULL)) AS offset"
    hashes = (
        f"xxhash64(substring(utf16, least(offset + {2 * i}, last), {2 * length})) AS hash_{i}"
        for i in range(_SHINGLES_PER_ROW)
    )
    return encoded.selectExpr("*", offsets).selectExpr(
        "node", "shiftright(last, 1) + 1L AS n_shingles", *hashes
    )


def _shingle_hashes(line: Column | str, length: int) -> Column:
    """Return an array of the line's 64-bit shingle hashes, including duplicates."""

    def hash_shingles(utf16: Column) -> Column:
        offsets = sequence(lit(1), F.length(utf16) - (2 * length - 1), lit(2))
        return transform(
            offsets, lambda offset: xxhash64(substring(utf16, offset, 2 * length))
        )

    return bind_once(encode(line, "UTF-16LE"), hash_shingles)


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Keep the pairs ``(a, b)`` whose exact Jaccard similarity meets the threshold."""
    joined = pairs.join(texts.toDF("b", "right"), "b").join(
        texts.toDF("a", "left"), "a"
    )
    hashes = struct(
        *(
            _shingle_hashes(side, similarity.shingle).alias(side)
            for side in ("left", "right")
        )
    )
    intersection_size = "size(array_intersect(left, right))"
    union_size = "size(array_union(left, right))"
    meets_threshold = (
        f"{intersection_size} >= {similarity.threshold}D * {union_size} - {_EPSILON}"
    )
    # Emitting the hashes from a generator blocks filter pushdown, so each is computed only once.
    return stored(
        joined.select("a", "b", inline(array(hashes)))
        .filter(meets_threshold)
        .select("a", "b"),
        "line-links",
    )


def _pivot_candidate_pairs(
    non_pivots: DataFrame, bitmaps: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the pairs ``(a, b)`` of a line and its pivot that pass the bitmap filter."""
    pairs = non_pivots.selectExpr("node AS a", "pivot AS b").distinct()
    # Spark splits a skewed pivot across tasks only if the next join uses a different key.
    joined = pairs.join(bitmaps.alias("y"), expr("b = y.node")).join(
        bitmaps.alias("x"), expr("a = x.node")
    )
    return joined.filter(_bitmap_filter_condition(similarity.threshold)).select(
        "a", "b"
    )


def _assign_tiles(members: DataFrame, bitmaps: DataFrame, tile_size: int) -> DataFrame:
    """Return ``(bucket, tile, node, root)`` for buckets with a member outside the pivot's component (``stray``).

    Those members are hashed to the rows of a tile grid and all members to its columns, so each ``stray`` member shares
    a tile with every other member.
    """
    tile_fraction = expr(
        f"least(greatest(n_shingles / {_SHINGLES_PER_SLOT}, 1) / {tile_size}, 1) AS share"
    )
    grid_sizes = (
        members.join(bitmaps.select("node", tile_fraction), "node")
        .groupBy("bucket")
        .agg(
            expr("ceil(sum(IF(stray, share, 0))) AS rows"),
            expr("ceil(sum(share)) AS columns"),
        )
    )
    with_grid = members.join(
        stored(grid_sizes.filter("rows > 0"), "mixed-buckets"), "bucket"
    )
    row_start = "pmod(xxhash64(node), rows) * columns"
    row_tiles = f"IF(stray, sequence({row_start}, {row_start} + columns - 1), array())"
    column_tiles = (
        "sequence(pmod(xxhash64(node), columns), rows * columns - 1, columns)"
    )
    tiles = with_grid.selectExpr(
        "bucket",
        f"explode(array_union({row_tiles}, {column_tiles})) AS tile",
        "node",
        "root",
    )
    return stored(tiles, "line-tiles")


def _cross_component_edges(
    tiles: DataFrame, bitmaps: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return enough edges ``(a, b)`` to connect all components that have similar lines in the same tile.

    Presence bitmaps are a weak filter for long or repetitive lines, so they only select which lines get parity bitmaps.
    """
    tiles = stored(
        _filter_candidate_members(tiles, bitmaps, similarity).select(*tiles.columns),
        "close-members",
    )
    texts = stored(_filter_lines_by_node(texts, tiles), "close-lines")
    parity_bitmaps = stored(_parity_bitmaps(texts, similarity.shingle), "line-parities")
    candidates = _filter_candidate_members(tiles, parity_bitmaps, similarity).join(
        texts, "node"
    )
    return stored(_spanning_links(candidates, similarity), "line-links")


def _filter_candidate_members(
    tiles: DataFrame, bitmaps: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the members, with their bitmaps, that may match a line from another component in the same tile."""
    members = tiles.join(bitmaps, "node")
    is_cross_component = "x.bucket = y.bucket AND x.tile = y.tile AND x.root != y.root"
    join_condition = expr(
        f"{is_cross_component} AND {_bitmap_filter_condition(similarity.threshold)}"
    )
    return members.alias("x").join(
        members.alias("y").hint("merge"), join_condition, "left_semi"
    )


def _spanning_links(members: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return one edge ``(a, b)`` between roots per merge of two components, however many of their lines match.

    The lines in a tile are processed sequentially, and each merges the groups of earlier lines in which it has a match.
    The search of a group short-circuits on the first match, so near duplicates cost about one comparison each.
    """

    def with_shingles(member: Column) -> Column:
        return member.withField(
            "shingles",
            array_distinct(_shingle_hashes(member["line"], similarity.shingle)),
        )

    union_size = "size(x.shingles) + size(y.shingles) - common"
    meets_threshold = (
        f"common -> common >= {similarity.threshold}D * ({union_size}) - {_EPSILON}"
    )
    is_similar = f"exists(array(size(array_intersect(x.shingles, y.shingles))), {meets_threshold})"
    is_match = f"x.root = y.root OR ({_bitmap_filter_condition(similarity.threshold)} AND {is_similar})"
    # Single-element arrays bind a value to a lambda variable. Groups hold indices into ``lines``, most recent first.
    matches_group = f"exists(g, j -> exists(array(lines[j]), y -> {is_match}))"
    hits = f"transform(groups, g -> exists(array(lines[i]), x -> {matches_group}))"
    merged_group = "concat(array(i), flatten(filter(groups, (g, n) -> hits[n])))"
    step = f"transform(array({hits}), hits -> concat(array({merged_group}), filter(groups, (g, n) -> NOT hits[n])))[0]"
    groups = f"aggregate(sequence(0, size(lines) - 1), CAST(array() AS array<array<int>>), (groups, i) -> {step})"
    roots = f"explode(transform({groups}, g -> array_distinct(transform(g, i -> lines[i].root)))) AS roots"
    sorted_members = sort_array(
        collect_list(struct("root", *members.drop("bucket", "tile", "root").columns))
    )
    by_tile = members.repartition("bucket", "tile").groupBy("bucket", "tile")
    merged_roots = by_tile.agg(
        transform(sorted_members, with_shingles).alias("lines")
    ).selectExpr(roots)
    return merged_roots.selectExpr(
        "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
    )


def _bitmap_filter_condition(threshold: float) -> str:
    """Build a SQL predicate on the bitmaps ``x`` and ``y`` that holds for every pair of similar lines.

    The Hamming distance between the bitmaps is a lower bound on the number of differing shingles, and ``n_shingles``
    is an upper bound on the size of each line's shingle set.
    """
    hamming_distance = " + ".join(
        f"bit_count(x.word_{word} ^ y.word_{word})" for word in range(_BITMAP_WORDS)
    )
    size_bound = f"least(x.n_shingles, y.n_shingles, (x.n_shingles + y.n_shingles) * {threshold / (1 + threshold)}D)"
    return f"{threshold}D * ({hamming_distance}) <= {1 - threshold}D * {size_bound} + {_EPSILON}"


def _presence_bitmaps(texts: DataFrame, length: int) -> DataFrame:
    """Build a bitmap per line in which each shingle sets one bit. This is idempotent, so no deduplication is needed."""
    hash_indices = range(_SHINGLES_PER_ROW)
    bits = _explode_shingles(texts, length).selectExpr(
        "node",
        "n_shingles",
        *(
            f"shiftleft(1L, int(shiftright(hash_{i}, 6) & {_BITMAP_WORDS - 1})) AS target_{i}"
            for i in hash_indices
        ),
        *(f"shiftleft(1L, int(hash_{i} & 63)) AS bit_{i}" for i in hash_indices),
    )

    def aggregate_word(index: int) -> Column:
        # The shifts produce an all-ones mask if this word is the target and zero otherwise, which is faster than a branch.
        masked_bits = (
            f"(bit_{i} & shiftright(shiftleft(target_{i}, {63 - index}), 63))"
            for i in hash_indices
        )
        return expr(f"bit_or({' | '.join(masked_bits)}) AS word_{index}")

    return bits.groupBy("node").agg(
        F.max("n_shingles").alias("n_shingles"),
        *map(aggregate_word, range(_BITMAP_WORDS)),
    )


def _parity_bitmaps(texts: DataFrame, length: int) -> DataFrame:
    """Build a bitmap per line in which each distinct shingle flips one bit, so long lines do not saturate it."""
    shingles = array_distinct(_shingle_hashes("line", length))
    bits = texts.select("node", explode_outer(shingles).alias("shingle")).selectExpr(
        "node",
        f"pmod(shiftright(shingle, 6), {_BITMAP_WORDS}) AS word",
        "shiftleft(1L, int(shingle & 63)) AS bit",
    )
    words = (
        expr(f"bit_xor(IF(word = {i}, bit, 0L)) AS word_{i}")
        for i in range(_BITMAP_WORDS)
    )
    return bits.groupBy("node").agg(count("*").alias("n_shingles"), *words)
