"""Detection and masking of personally identifiable information (PII).

Regular expressions detect fixed-format PII. Outside those spans, a semi-Markov conditional random
field predicts the boundaries and kinds of entities that depend on token shape and context: names,
postal addresses, local phone numbers, identity and account numbers, birth dates, secrets,
spelled-out email addresses and IPv6 addresses. Texts are processed map-side, without a shuffle.
"""

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sessionmill.llm.columns import sanitize_text
from sessionmill.llm.pii_examples import generate_synthetic_examples
from sessionmill.llm.pii_patterns import Span, find_pattern_spans
from sessionmill.llm.semi_markov import Example, SpanModel
from sessionmill.llm.workers import ship_package, slice_by_size

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_model": pa.bool_(),
        }
    )
)


@cache
def default_model() -> SpanModel:
    """Train a model on 8,000 synthetic sentences. Takes a few seconds and is cached per process."""
    return SpanModel.fit(list(generate_synthetic_examples(8000)))


def fit_span_model(
    labelled: DataFrame, max_examples: int = 10_000, n_epochs: int = 3
) -> SpanModel:
    """Train on labelled sentences: ``text`` with ``spans`` of ``kind``, ``start`` and ``end``.

    Collects at most ``max_examples`` rows, sampled by hash. Null spans are treated as empty.
    """
    df = labelled.select(sanitize_text("text"), F.array_compact("spans")).toDF(
        "text", "spans"
    )
    examples = [
        Example(text, [Span(span.kind, span.start, span.end) for span in spans or []])
        for text, spans in df.orderBy(F.xxhash64("text", "spans")).take(max_examples)
    ]
    return SpanModel.fit(examples, n_epochs)


def find_pii(
    docs: DataFrame, model: SpanModel | None = None, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column (``kind``, ``start``, ``end``, ``by_model``), sorted by start.

    Offsets are 0-based code point positions, and the end is exclusive. Regex spans of different
    kinds may overlap; model spans never overlap any other span.

    Returns one row per input row, including duplicates. Null and empty texts have no spans. An
    existing ``spans`` column is replaced; other columns pass through.
    """
    model_bc = _share(docs, model)

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _scan(texts, model_bc.value)], _SPANS_TYPE
        )

    return docs.withColumn("spans", find_spans(sanitize_text(text_column)))


def mask_pii(
    docs: DataFrame, model: SpanModel | None = None, text_column: str = "text"
) -> DataFrame:
    """Replace each span detected by ``find_pii`` with a mask for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask with the first span's kind. Null texts stay null.
    All rows and all other columns are preserved.
    """
    model_bc = _share(docs, model)

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        scanned = _scan(texts, model_bc.value)
        return pa.array(
            (text and _mask_spans(text, spans) for text, spans in scanned), pa.string()
        )

    return docs.withColumn(text_column, mask_texts(F.make_valid_utf8(text_column)))


def _share(docs: DataFrame, model: SpanModel | None) -> Broadcast:
    ship_package(docs.sparkSession)
    return docs.sparkSession.sparkContext.broadcast(model or default_model())


def _scan(
    texts: pa.Array, model: SpanModel
) -> Iterator[tuple[str | None, list[tuple]]]:
    for rows in slice_by_size(texts, 1 << 20):
        raw_texts = texts[rows].to_pylist()
        inputs = [text or "" for text in raw_texts]
        regex_spans = [find_pattern_spans(text) for text in inputs]
        for text, matched, predicted in zip(
            raw_texts, regex_spans, model.find(inputs, regex_spans)
        ):
            spans = [(*span, False) for span in matched] + [
                (*span, True) for span in predicted
            ]
            yield text, sorted(spans, key=lambda span: span[1])


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
