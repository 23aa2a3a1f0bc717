"""Extract the main text of web pages by removing boilerplate repeated across each host.

The token streams of a host's distinct pages are concatenated, and a suffix array finds long n-grams
shared by many pages. Blocks covered by these n-grams are boilerplate. Markup heuristics then handle
what repetition cannot detect: single-page hosts, one-off ads and reader comments.

A large host's pages are split into shards, and its n-grams into the same number of partitions.
N-grams are counted per shard and aggregated per partition, and the repeated ones are sent back to
the shards that contain them. No task holds all of a host's n-grams, and the result is independent
of the shard count.

Most n-grams occur once, and their hashes are larger than the text itself. To reduce shuffle size, a
first pass aggregates counts by *cell*, a hash bucket shared by a few n-grams. A cell's count is an
upper bound for its n-grams, so shuffling only the n-grams in frequent cells misses no repeats.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from sessionmill.llm.columns import (
    explode_partition_ids,
    hash_partition_id,
    sanitize_text,
)
from sessionmill.llm.markup import ARTICLE, UNMARKED, Block, parse_page
from sessionmill.llm.suffix_array import find_cross_page_repeats
from sessionmill.llm.words import hash_windows, hash_words
from sessionmill.llm.workers import sizes_to_offsets, ship_package
from sessionmill.sources.shared import materialize_lookup

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/:?#\s]+)"
# Counts as a token between blocks, so a menu of short entries is long enough to form n-grams.
_BLOCK_SEPARATOR = "\x00"
_HTML_BYTES_PER_CELL = 16
_SHARD_KEY_FIELDS = {"host": pa.string(), "shard": pa.int32()}
_COUNTS_SCHEMA = pa.schema(
    {**_SHARD_KEY_FIELDS, "part": pa.int32(), "counts": pa.binary()}
)
_REPEATS_SCHEMA = pa.schema(
    {
        **_SHARD_KEY_FIELDS,
        **dict.fromkeys(["repeated", "template"], pa.list_(pa.int64())),
    }
)
_COVERAGE_SCHEMA = pa.schema(
    {"host": pa.string(), "digest": pa.binary(), "covered": pa.binary()}
)
_PAGE_TYPE = pa.struct({"digest": pa.binary(), "blocks": pa.string()})


@dataclass(frozen=True)
class BoilerplateRule:
    """Boilerplate thresholds for n-grams of ``run_tokens`` tokens (words and block separators).

    An n-gram is boilerplate if it appears on at least ``repeat_pages`` distinct pages, regardless
    of host size. Fewer pages (minimum two) suffice if they make up ``repeat_share`` of the host.
    Articles quote each other, so inside article markup the n-gram must belong to the host's
    template, appearing on at least ``template_share`` of its pages and at least ``template_pages``
    pages. A whole block is dropped if these n-grams cover at least ``block_share`` of its words.
    """

    run_tokens: int = 6
    repeat_share: float = 0.02
    template_share: float = 0.6
    template_pages: int = 6
    block_share: float = 0.6
    repeat_pages: int = 20


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    url_column: str = "url",
    html_column: str = "html",
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Replace each page's HTML with its main ``text``: the retained blocks in order, one per line.

    ``n_repeat_blocks`` counts blocks dropped as repeats, and ``n_markup_blocks`` counts the other
    blocks dropped based on markup. ``shard_bytes`` limits the HTML size per suffix array.

    Returns one row per input row. Null or empty HTML yields empty text. Pages with no host in their
    URL are filtered by markup only. Pages with identical text count once, so duplicates never turn
    each other into boilerplate, and a page consisting only of repeats keeps its non-template
    blocks. Other columns pass through unless they share a name with one of the three new columns.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(
        F.struct("*").alias("row"),
        F.regexp_extract(F.lower(sanitize_text(url_column)), _HOST_PATTERN, 1).alias(
            "host"
        ),
        sanitize_text(html_column).alias("html"),
    )
    coverage = materialize_lookup(
        _compute_page_coverage(pages.where("host != ''"), rule, shard_bytes)
    )

    @F.arrow_udf(from_arrow_type(_PAGE_TYPE))
    def parse_html(html: pa.Array) -> pa.Array:
        parsed = (parse_page(source.as_py()).blocks for source in html)
        rows = [
            (
                xxhash.xxh3_128_digest(_encode_stream(blocks)),
                json.dumps(blocks, ensure_ascii=False),
            )
            for blocks in parsed
        ]
        return pa.array(rows, _PAGE_TYPE)

    @F.arrow_udf("struct<text: string, n_repeat_blocks: long, n_markup_blocks: long>")
    def extract_text(blocks: pa.Array, covered: pa.Array) -> pa.Array:
        rows = [
            _extract_page_text(page.as_py(), flags.as_py())
            for page, flags in zip(blocks, covered)
        ]
        count_fields = dict.fromkeys(["n_repeat_blocks", "n_markup_blocks"], pa.int64())
        return pa.array(rows, pa.struct({"text": pa.string(), **count_fields}))

    extracted = (
        pages.select("row", "host", parse_html("html").alias("page"))
        .select("row", "host", "page.*")
        .join(coverage, ["host", "digest"], "left")
        .select("row", extract_text("blocks", "covered").alias("found"))
    )
    replaced_columns = {html_column.lower(), *extracted.schema["found"].dataType.names}
    other_columns = [
        name
        for name in pages.schema["row"].dataType.names
        if name.lower() not in replaced_columns
    ]
    return extracted.select(
        *(F.col("row")[name].alias(name) for name in other_columns), "found.*"
    )


def _compute_page_coverage(
    pages: DataFrame, rule: BoilerplateRule, shard_bytes: int
) -> DataFrame:
    """Return ``covered`` flags by host and stream ``digest``, omitting pages with no covered block.

    The flags are one byte per block for repeated n-grams, then one per block for template n-grams.
    """
    # Keep all passes over the streams in one plan so they reuse the same shuffle.
    streams = _build_distinct_streams(pages, shard_bytes)
    shards = streams.groupBy("host", "shard")
    host_sizes = streams.groupBy("host", "n_shards").agg(F.count("*").alias("n_pages"))
    partitions = host_sizes.withColumn(
        "part", explode_partition_ids(F.col("n_shards"))
    ).groupBy("host", "part")
    n_cells = max(1, shard_bytes // _HTML_BYTES_PER_CELL)

    def cogroup_with_repeats(counts: DataFrame):
        repeats = partitions.cogroup(counts.groupBy("host", "part")).applyInArrow(
            lambda host_size, partition: _find_repeated_ngrams(
                host_size, partition, rule
            ),
            from_arrow_schema(_REPEATS_SCHEMA),
        )
        return shards.cogroup(repeats.groupBy("host", "shard"))

    cell_counts = shards.applyInArrow(
        lambda shard: _count_cells(shard, rule, n_cells),
        from_arrow_schema(_COUNTS_SCHEMA),
    )
    ngram_counts = cogroup_with_repeats(cell_counts).applyInArrow(
        lambda shard, cells: _count_ngrams(shard, cells, rule, n_cells),
        from_arrow_schema(_COUNTS_SCHEMA),
    )
    return cogroup_with_repeats(ngram_counts).applyInArrow(
        lambda shard, repeats: _compute_shard_coverage(shard, repeats, rule),
        from_arrow_schema(_COVERAGE_SCHEMA),
    )


def _build_distinct_streams(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Return each distinct page's compressed token ``stream``, partitioned by host and shard."""
    n_distinct = F.approx_count_distinct("html")
    n_shards_by_size = F.ceil(n_distinct * F.avg(F.octet_length("html")) / shard_bytes)
    n_shards = F.least(n_shards_by_size, n_distinct)
    large_hosts = (
        pages.groupBy("host").agg(n_shards.alias("n_shards")).where("n_shards > 1")
    )
    return (
        pages.select("host", "html")
        .mapInArrow(_encode_stream_batches, "host string, stream binary")
        .join(materialize_lookup(large_hosts), "host", "left")
        .fillna({"n_shards": 1})
        .withColumn("shard", hash_partition_id(F.col("n_shards"), "stream"))
        .repartition("host", "shard")
        .distinct()
    )


def _encode_stream(blocks: list[Block]) -> bytes:
    """Encode each block and separator on its own line, since a block may contain the separator."""
    return f"\n{_BLOCK_SEPARATOR}\n".join(
        ["", *(block.text for block in blocks), ""]
    ).encode()


def _encode_stream_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode pages as compressed streams, deduplicating within each task to avoid shard skew."""
    seen = set()
    for batch in batches:
        columns = {"host": [], "stream": []}
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            stream = _encode_stream(parse_page(html.as_py()).blocks)
            if (dedup_key := (host, xxhash.xxh3_128_digest(stream))) not in seen:
                seen.add(dedup_key)
                columns["host"].append(host)
                columns["stream"].append(zlib.compress(stream, 1))
        yield pa.record_batch(
            columns, pa.schema({"host": pa.string(), "stream": pa.binary()})
        )


def _decompress_streams(shard: pa.Table) -> list[bytes]:
    return [zlib.decompress(stream) for stream in shard["stream"].to_pylist()]


def _count_cells(shard: pa.Table, rule: BoilerplateRule, n_cells: int) -> pa.Table:
    """Count the shard's n-gram occurrences by cell. A host has ``n_cells`` cells per shard."""
    n_shards = shard["n_shards"][0].as_py()
    if n_shards == 1:
        return _COUNTS_SCHEMA.empty_table()
    tokens, _ = hash_words(pa.array(_decompress_streams(shard), pa.string()))
    cells = hash_windows(tokens, rule.run_tokens).view(np.int64) % (n_cells * n_shards)
    return _partition_counts(shard, *np.unique(cells, return_counts=True))


def _count_ngrams(
    shard: pa.Table, cells: pa.Table, rule: BoilerplateRule, n_cells: int
) -> pa.Table:
    """Count the shard's pages containing each n-gram, using frequent ``cells`` as a prefilter."""
    n_shards = shard["n_shards"][0].as_py()
    if n_shards > 1 and not cells:
        return _COUNTS_SCHEMA.empty_table()
    tokens, offsets = hash_words(pa.array(_decompress_streams(shard), pa.string()))
    windows = hash_windows(tokens, rule.run_tokens).view(np.int64)
    # An n-gram on only one page of this shard may also appear in other shards.
    min_pages = 2 if n_shards == 1 else 1
    ngrams = np.sort(
        windows[find_cross_page_repeats(tokens, offsets, rule.run_tokens, min_pages)]
    )
    if n_shards > 1:
        frequent_cells = cells["repeated"].combine_chunks().flatten()
        ngrams = ngrams[
            np.asarray(pc.is_in(ngrams % (n_cells * n_shards), frequent_cells))
        ]
    if not len(ngrams):
        return _COUNTS_SCHEMA.empty_table()
    starts, ngram_ids = _match_ngrams(ngrams, windows)
    page_ids = np.searchsorted(offsets, starts, side="right")
    page_ngram_keys = np.sort(
        (page_ids * len(ngrams) + ngram_ids)[
            starts + rule.run_tokens <= offsets[page_ids]
        ]
    )
    distinct_keys = page_ngram_keys[np.diff(page_ngram_keys, prepend=-1) > 0]
    return _partition_counts(
        shard, ngrams, np.bincount(distinct_keys % len(ngrams), minlength=len(ngrams))
    )


def _partition_counts(
    shard: pa.Table, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Split a shard's counts into one row per partition; ``keys`` are sorted n-grams or cells."""
    if not len(keys):
        return _COUNTS_SCHEMA.empty_table()
    host, shard_id, n_shards = (
        shard[name][0].as_py() for name in ("host", "shard", "n_shards")
    )
    order = np.argsort(keys % n_shards, kind="stable")
    partitions, starts = np.unique(keys[order] % n_shards, return_index=True)
    packed = [
        _encode_counts(keys[indices], counts[indices])
        for indices in np.split(order, starts[1:])
    ]
    return pa.table(
        [[host] * len(partitions), [shard_id] * len(partitions), partitions, packed],
        schema=_COUNTS_SCHEMA,
    )


def _encode_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted keys and byte-shuffle them with the counts so zero high bytes compress."""
    pairs = np.column_stack([np.diff(keys, prepend=0), counts])
    return zlib.compress(pairs.view(np.uint8).T.tobytes(), 1)


def _decode_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(16, -1)
    deltas, counts = byte_planes.T.copy().view(np.int64).T
    return np.cumsum(deltas), counts


def _find_repeated_ngrams(
    host_size: pa.Table, partition: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Sum a partition's counts and return each shard's ``repeated`` and ``template`` n-grams."""
    if not partition:
        return _REPEATS_SCHEMA.empty_table()
    ngrams, counts = zip(*map(_decode_counts, partition["counts"].to_pylist()))
    offsets = sizes_to_offsets([len(shard_ngrams) for shard_ngrams in ngrams])
    ngrams = np.concatenate(ngrams)
    _, codes = np.unique(ngrams, return_inverse=True)
    totals = np.bincount(codes, np.concatenate(counts))[codes]
    share = totals / host_size["n_pages"][0].as_py()
    is_repeated = ((totals >= rule.repeat_pages) | (share >= rule.repeat_share)) & (
        totals >= 2
    )
    is_template = (
        is_repeated & (share >= rule.template_share) & (totals >= rule.template_pages)
    )
    ngram_lists = (
        pa.ListArray.from_arrays(sizes_to_offsets(mask)[offsets], ngrams[mask])
        for mask in (is_repeated, is_template)
    )
    repeats = pa.table(
        [partition["host"], partition["shard"], *ngram_lists], schema=_REPEATS_SCHEMA
    )
    return repeats.filter(np.logical_or.reduceat(is_repeated, offsets[:-1]))


def _compute_shard_coverage(
    shard: pa.Table, repeats: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Flag the blocks covered by repeated and template n-grams on each page of the shard."""
    if not repeats:
        return _COVERAGE_SCHEMA.empty_table()
    repeated, template = (
        np.sort(repeats[name].combine_chunks().flatten())
        for name in ("repeated", "template")
    )
    host = shard["host"][0].as_py()
    streams = _decompress_streams(shard)
    rows = []
    tokens, offsets = hash_words(pa.array(streams, pa.string()))
    all_windows = hash_windows(tokens, rule.run_tokens)
    for stream, start, end in zip(streams, offsets, offsets[1:]):
        windows = all_windows[start : max(start, end - rule.run_tokens + 1)]
        n_words = np.array(
            [text.count(b" ") + 1 for text in stream.split(b"\n")[2:-1:2]], np.int64
        )
        flags = np.array(
            [
                _flag_covered_blocks(n_words, windows, ngrams, rule)
                for ngrams in (repeated, template)
            ]
        )
        if flags.any():
            digest = xxhash.xxh3_128_digest(stream)
            rows.append({"host": host, "digest": digest, "covered": flags.tobytes()})
    return pa.Table.from_pylist(rows, _COVERAGE_SCHEMA)


def _match_ngrams(
    ngrams: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of windows found in the sorted ``ngrams``, and their n-gram indices."""
    windows = windows.view(np.int64)
    indices = np.searchsorted(ngrams, windows)
    starts = np.flatnonzero(ngrams.take(indices, mode="clip") == windows)
    return starts, indices[starts]


def _extract_page_text(blocks_json: str, covered: bytes | None) -> tuple[str, int, int]:
    blocks = [Block(*fields) for fields in json.loads(blocks_json)]
    flags = list(map(bool, covered or bytes(2 * len(blocks))))
    return _remove_boilerplate(blocks, flags[: len(blocks)], flags[len(blocks) :])


def _remove_boilerplate(
    blocks: list[Block], is_repeated: list[bool], is_template: list[bool]
) -> tuple[str, int, int]:
    """Filter blocks by repetition, then markup; return the remaining text and both drop counts."""
    main_zone = max([UNMARKED, *(block.zone for block in blocks)])
    is_content = [
        b.zone == main_zone and (main_zone == ARTICLE or not b.is_mostly_links)
        for b in blocks
    ]
    is_boilerplate = [
        template if block.zone == ARTICLE else repeated
        for block, repeated, template in zip(blocks, is_repeated, is_template)
    ]
    # A page that would lose every block is a near-duplicate, so fall back to looser filters.
    fallback_mask = is_template if main_zone == UNMARKED else [False] * len(blocks)
    for drop_mask in (is_boilerplate, is_template, fallback_mask):
        if lines := [
            b.text
            for b, drop, eligible in zip(blocks, drop_mask, is_content)
            if eligible and not drop
        ]:
            break
    return "\n".join(lines), sum(drop_mask), len(blocks) - len(lines) - sum(drop_mask)


def _flag_covered_blocks(
    n_words: np.ndarray, windows: np.ndarray, ngrams: np.ndarray, rule: BoilerplateRule
) -> np.ndarray:
    if not len(ngrams):
        return np.zeros(len(n_words), bool)
    boundaries = sizes_to_offsets(n_words + 1)
    is_covered = np.zeros(boundaries[-1] + 1, bool)
    starts, _ = _match_ngrams(ngrams, windows)
    is_covered[starts[:, None] + np.arange(rule.run_tokens)] = True
    is_covered[boundaries] = False
    return (
        np.diff(sizes_to_offsets(is_covered)[boundaries]) >= rule.block_share * n_words
    )
