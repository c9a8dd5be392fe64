"""PII redaction: select spans from the scored candidates and mask them."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    expr,
    length,
    lit,
    size,
    sort_array,
    substring,
    transform,
    upper,
    when,
)

from loupe.functions.sql import any_of, literal
from loupe.llm.pii.candidates import candidate_spans
from loupe.llm.pii.formulas import let, named_struct, prefix_scan
from loupe.llm.pii.model import SpanModel
from loupe.llm.texts import bind_once, text_or_empty

_UTF32_BYTES = 4


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text: str = "text"
) -> DataFrame:
    """Add the sorted PII ``spans``, as ``(start, end, kind, standard, score)``, and the ``redacted`` text.

    Offsets are in code points and the end is exclusive. Standard spans are always included. Other spans are included
    if their score meets the threshold and no other selected span contains them. For spans with identical offsets,
    ties are broken by standard first, then highest score, then kind in ascending order. In ``redacted``, the spans
    are replaced with tags such as ``[EMAIL]``.

    This is a projection with no shuffle, so it also works on streaming DataFrames.

    NULL and empty texts produce no spans and an empty ``redacted`` text. Duplicate rows get the same result. Existing
    columns with the output names are overwritten, and empty input produces empty output.
    """
    masked = when(
        size("spans") > 0, _mask_spans(text_or_empty(text), col("spans"))
    ).otherwise(text_or_empty(text))
    return docs.withColumn(
        "spans", expr(_select_spans(candidate_spans(text), model))
    ).withColumn("redacted", masked)


def _select_spans(candidates: str, model: SpanModel) -> str:
    """Build the SQL that scores the candidates, applies the thresholds and drops nested non-standard spans.

    Candidates are ranked so that each span sorts after every span that contains it.
    """
    result = named_struct(
        {name: f"span.{name}" for name in ("start", "end", "kind", "standard")}
        | {"score": "score"}
    )
    sort_key = "struct(span.start, -span.end, NOT span.standard, -score, span.kind)"
    conditions = (
        f"span.kind = '{kind}' AND score >= {literal(cutoff)}"
        for kind, cutoff in model.thresholds.items()
    )
    entry = f"IF({any_of(['span.standard', *conditions])}, {named_struct({'rank': sort_key, 'span': result})}, NULL)"
    ranked = f"sort_array(array_compact(transform({candidates}, span -> {let('score', model.formula, entry)}))).span"
    filtered = "filter(ranked, (span, i) -> span.standard OR span.end > coalesce(get(reach, i - 1), 0))"
    return let(
        "ranked",
        ranked,
        let("reach", prefix_scan("greatest", "ranked.end"), f"sort_array({filtered})"),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with a single tag, keeping the text between them.

    Gaps are found by pairing the sorted starts with the sorted ends; a negative length indicates an overlap. They are
    sliced from the fixed-width UTF-32 encoding, so seeking to an offset does not require scanning the text.
    """
    gaps = arrays_zip(
        array_prepend(sort_array(spans["end"]), 0).alias("start"),
        array_append(spans["start"], length(text)).alias("end"),
        transform(
            spans["kind"], lambda kind: concat(lit("["), upper(kind), lit("]"))
        ).alias("tag"),
    )

    def render_gap(utf32: Column, gap: Column) -> Column:
        gap_bytes = substring(
            utf32,
            gap["start"] * _UTF32_BYTES + 1,
            (gap["end"] - gap["start"]) * _UTF32_BYTES,
        )
        return when(
            gap["start"] <= gap["end"],
            concat_ws("", decode(gap_bytes, "UTF-32"), gap["tag"]),
        )

    return concat_ws(
        "",
        bind_once(
            encode(text, "UTF-32"),
            lambda utf32: transform(gaps, partial(render_gap, utf32)),
        ),
    )
