"""Suffix-array deduplication: remove every passage that occurs more than once in a corpus, at byte granularity.

The suffix array is built in blocks. Spark partitions the suffixes by anchor (see ``anchors``), so that any two
with a long enough common prefix share a block. Tasks sort each block with the difference-cover algorithm and
compare adjacent prefixes (see ``difference_cover``). Three optimizations keep blocks small without missing repeats:

- A suffix with a unique anchor cannot match any other, so its bytes are never shuffled.
- Identical texts are deduplicated by SHA-256 and counted, so each is sorted only once.
- Segments of a hot anchor, one too frequent for a single block, are repartitioned by longer anchors.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.anchors import split_anchored_segments
from tallyhouse.llm.batches import release_memory, limit_arrow_batch_size
from tallyhouse.llm.difference_cover import find_repeated_ranges
from tallyhouse.llm.expressions import let, coalesce_empty, unwrap_row, wrap_row
from tallyhouse.llm.sparse import sparse_join
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.scratch import materialize, materialize_and_clean_up

MAX_ANCHOR_BYTES = 1 << 19

# Anchors are grouped into blocks of about this size, so that sorting fits in the CPU cache.
_BLOCK_BYTES = 1 << 16
# Each recursive repartition reduces a suffix's candidate anchor positions by this factor.
_NARROWING = 14
_RANGES_SCHEMA = pa.schema(
    [("digest", pa.binary()), ("start", pa.int32()), ("stop", pa.int32())]
)


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
    report_length: int | None = None,
) -> DataFrame:
    """Remove from each ``text`` every substring of ``length`` UTF-8 bytes that also occurs at another position.

    All occurrences are removed, whether they overlap, are in the same text or are in different rows, so a duplicate
    row loses its entire text if it is long enough. Matches never span rows. Ids are ignored, and null and empty
    texts are unchanged. Every row keeps its columns and gains the following, replacing any with the same name:

    - ``spans``: the maximal removed byte ranges, each from ``start`` to ``stop`` (exclusive)
    - ``kept_bytes``: the remaining bytes, concatenated
    - ``kept_text``: the remaining text, excluding characters split by a span boundary

    Set ``report_length`` to also report repeats too short to be removed, at the cost of a second search. This adds
    ``repeated_spans``: the maximal byte ranges covered by repeats of that many bytes, whether removed or not.

    ``max_anchor_bytes`` limits the bytes that one anchor sends to a task. It does not affect the result.
    """
    if length < 1 or max_anchor_bytes > MAX_ANCHOR_BYTES:
        raise ValueError(
            f"length must be positive, and max_anchor_bytes at most {MAX_ANCHOR_BYTES}"
        )
    if report_length is not None and not 1 <= report_length <= length:
        raise ValueError(f"report_length must be positive and at most {length}")
    limit_arrow_batch_size(docs.sparkSession)
    data = coalesce_empty("text").cast("binary")
    texts = docs.select(data.alias("data"))
    if report_length is None:
        matches = _search(texts, length, max_anchor_bytes)
        report_columns = {}
    else:
        matches = _find_removal_and_report_spans(
            texts, length, report_length, max_anchor_bytes
        )
        report_columns = {"repeated_spans": F.coalesce("repeated_spans", F.array())}
    docs_with_spans = sparse_join(
        wrap_row(docs, digest=_digest(data)), matches, ["digest"], "left", salted=True
    )

    spans = F.col("spans")
    data = coalesce_empty("row.text").cast("binary")
    return unwrap_row(
        docs_with_spans,
        spans=F.coalesce(spans, F.array()),
        kept_bytes=F.when(spans.isNull(), data).otherwise(
            let(data, partial(_remove_byte_spans, spans)).cast("binary")
        ),
        kept_text=F.when(spans.isNull(), F.col("row.text")).otherwise(
            let(data, partial(_remove_character_spans, spans))
        ),
        **report_columns,
    )


def _digest(data: Column | str) -> Column:
    return F.unhex(F.sha2(data, 256))


def _search(texts: DataFrame, length: int, max_anchor_bytes: int) -> DataFrame:
    search = partial(
        _find_repeated_spans, texts, length, (length + 1) // 2, max_anchor_bytes
    )
    return materialize_and_clean_up(texts.sparkSession, search)


def _find_removal_and_report_spans(
    texts: DataFrame, length: int, report_length: int, max_anchor_bytes: int
) -> DataFrame:
    """Return ``repeated_spans`` and any ``spans`` per ``digest``. A text with a long repeat always has a short one."""
    report_spans = _search(texts, report_length, max_anchor_bytes).withColumnRenamed(
        "spans", "repeated_spans"
    )
    return report_spans.join(_search(texts, length, max_anchor_bytes), "digest", "left")


def _find_repeated_spans(
    texts: DataFrame, length: int, reach: int, max_anchor_bytes: int
) -> DataFrame:
    """Return the ``digest`` and ``spans`` of each distinct binary ``data`` value that contains a repeat."""
    texts = texts.filter(F.length("data") >= length).select(
        _digest("data").alias("digest"), "data"
    )
    indexed = texts.select(
        "digest",
        split_anchored_segments(F.col("data"), length, reach).alias("stretches"),
    )
    distinct = materialize(
        indexed.groupBy("digest", "stretches").agg(F.count("*").alias("copies"))
    )
    ranges = distinct.filter("copies > 1").selectExpr(
        "digest", "0 AS start", "element_at(stretches, -1).stop AS stop"
    )

    segments = distinct.select("digest", F.inline("stretches"))
    anchors = segments.groupBy("anchor").agg(
        F.sum("places").alias("places"),
        (F.sum(F.col("stop") - F.col("start")) > max_anchor_bytes).alias("crowded"),
    )
    candidates = sparse_join(
        segments,
        anchors.filter("places > 1").drop("places"),
        ["anchor"],
        "inner",
        salted=True,
    )
    segment = F.struct("anchor", "crowded", "start", "stop")
    candidates_by_digest = candidates.groupBy("digest").agg(
        F.collect_list(segment).alias("wanted")
    )
    sources = materialize(
        sparse_join(texts, candidates_by_digest, ["digest"], "inner", once_per_key=True)
    )

    partitioned = (
        _extract_segments(sources, crowded=False)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    ranges = ranges.union(
        partitioned.mapInArrow(
            partial(_find_repeats_in_blocks, length),
            "digest binary, start int, stop int",
        )
    )
    if not sources.filter(F.array_contains("wanted.crowded", True)).isEmpty():
        ranges = ranges.union(
            _search_hot_anchors(
                materialize(_extract_segments(sources, crowded=True)),
                length,
                reach,
                max_anchor_bytes,
            )
        )
    return _merge_ranges(ranges)


def _extract_segments(sources: DataFrame, crowded: bool) -> DataFrame:
    """Return each candidate segment's ``data``, ``anchor`` and ``start`` in the text identified by ``digest``."""

    def slice_segment(data: Column, segment: Column) -> Column:
        segment_bytes = F.substring(
            data, segment.start + 1, segment.stop - segment.start
        )
        return F.struct(
            segment.anchor.alias("anchor"),
            segment.start.alias("start"),
            segment_bytes.alias("data"),
        )

    selected = F.filter("wanted", lambda segment: segment.crowded == crowded)
    segments = let(
        F.col("data"),
        lambda data: F.transform(
            selected, lambda segment: slice_segment(data, segment)
        ),
    )
    return sources.select("digest", F.inline(segments))


def _search_hot_anchors(
    segments: DataFrame, length: int, reach: int, max_anchor_bytes: int
) -> DataFrame:
    """Find repeated ranges in the segments of hot anchors by searching them as a separate corpus."""
    if reach > 1:
        matches = _find_repeated_spans(
            segments, length, max(1, reach // _NARROWING), max_anchor_bytes
        )
    else:
        # Each segment is now exactly the target length, so only exact duplicates remain to be found.
        duplicates = (
            segments.groupBy(_digest("data").alias("digest"))
            .count()
            .filter("count > 1")
        )
        matches = duplicates.select(
            "digest",
            F.array(F.struct(F.lit(0).alias("start"), F.lit(length).alias("stop"))),
        )
    locations = segments.select(
        "digest", F.col("start").alias("offset"), _digest("data").alias("piece")
    )
    joined = salted_lookup(
        locations, materialize(matches.toDF("piece", "spans")), ["piece"], "inner"
    )
    return joined.select("digest", "offset", F.inline("spans")).selectExpr(
        "digest", "offset + start", "offset + stop"
    )


def _find_repeats_in_blocks(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_anchor_blocks(batches):
        segments, locations = list(block), list(block.values())
        ranges = find_repeated_ranges(segments, length)
        ranges += [
            (i, 0, len(segment))
            for i, segment in enumerate(segments)
            if len(locations[i]) > 1
        ]
        rows = [
            (digest, offset + start, offset + stop)
            for i, start, stop in ranges
            for digest, offset in locations[i]
        ]
        if rows:
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=_RANGES_SCHEMA
            )


def _iter_anchor_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[bytes, list[tuple[bytes, int]]]]:
    """Yield blocks mapping distinct segments to their locations. Input is sorted by anchor; no anchor spans blocks."""
    block = defaultdict(list)
    block_size = 0
    previous_anchor = None
    for batch in batches:
        release_memory()
        for digest, anchor, start, data in zip(
            *batch.to_pydict().values(), strict=True
        ):
            if block_size >= _BLOCK_BYTES and anchor != previous_anchor:
                yield block
                block, block_size = defaultdict(list), 0
            block_size += 0 if data in block else len(data)
            block[data].append((digest, start))
            previous_anchor = anchor
    if block:
        yield block


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each text's adjacent or overlapping ranges, sorting starts and stops independently to find the gaps."""
    bounds = ranges.groupBy("digest").agg(
        *[F.sort_array(F.collect_list(col)).alias(col) for col in ("start", "stop")]
    )
    starts = F.filter(
        "start", lambda start, i: F.coalesce(start > F.get("stop", i - 1), F.lit(True))
    )
    stops = F.filter(
        "stop", lambda stop, i: F.coalesce(stop < F.get("start", i + 1), F.lit(True))
    )
    spans = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )
    return bounds.select("digest", spans.alias("spans"))


def _remove_byte_spans(spans: Column, data: Column) -> Column:
    """Concatenate the bytes outside the spans. The result is a string, which Spark does not validate as UTF-8."""
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.length(data))
    slices = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(data, start + 1, stop - start).cast("string"),
    )
    return F.array_join(slices, "")


def _remove_character_spans(spans: Column, data: Column) -> Column:
    def find_boundary(offset: Column, step: int) -> Column:
        """Return the nearest offset in the direction of ``step`` that is not a UTF-8 continuation byte."""
        nearest = offset + 3 * step
        for pos in (offset + 2 * step, offset + step, offset):
            nearest = F.when(
                F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), nearest
            ).otherwise(pos)
        return nearest

    def expand_span(span: Column) -> Column:
        return F.struct(
            find_boundary(span.start, -1).alias("start"),
            find_boundary(span.stop, 1).alias("stop"),
        )

    return _remove_byte_spans(F.transform(spans, expand_span), data)
