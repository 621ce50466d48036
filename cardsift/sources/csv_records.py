"""Split CSV files into records in parallel, even when quoted fields contain line breaks.

A task that starts mid-file cannot tell whether it is inside quotes, which is why Spark's CSV source reads a multiline
file in a single task. Here a first pass scans each split for both possible initial quote states, and a window over
each file's splits resolves the actual state. A second pass then extracts records locally. Only fragments of records
that cross a split boundary are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    first,
    lag,
    lit,
    max_by,
    octet_length,
    rtrim,
    struct,
    when,
)

from cardsift.frames import (
    broadcast_if_small,
    collect_small,
    create_local_df,
    materialize,
)
from cardsift.sources.lines import SPLITS_TO_BROADCAST, read_lines_with_splits
from cardsift.sources.storage import Path

MAX_RECORD_BYTES = 256 << 20
_MAX_HEADER_CHARS = 1 << 18
_MAX_HEADERS = 10_000

# A quote only opens a quoted field when it is the first character, so the one in ``5" disk`` is a literal.
_WITHIN_QUOTES = r'(?:[^"]|"")*'
_BARE = r'(?:[^",][^,]*)?'
_FIELDS_PATTERN = rf'(?:(?:"{_WITHIN_QUOTES}")?{_BARE},)*'
_OPENS_QUOTE_PATTERN = rf'\A{_FIELDS_PATTERN}"{_WITHIN_QUOTES}\z'
_STAYS_QUOTED_PATTERN = (
    rf'\A(?:{_WITHIN_QUOTES}"{_BARE},{_FIELDS_PATTERN}")?{_WITHIN_QUOTES}\z'
)
_BLANK_LINES = ["", "\r"]

_SPLIT_KEYS = ["file", "split"]
_QUOTE_STATE_SCHEMA = "file string, split bigint, opens boolean, stays_open boolean, has_text boolean, header string"
_FRAGMENT_SCHEMA = (
    "file string, split bigint, header_no int, role string, record string"
)


@dataclass(frozen=True)
class CsvRecords:
    """Distinct ``headers`` ordered by file name, and ``rows`` with ``file_name``, ``header_no`` and ``record``."""

    headers: list[str]
    rows: DataFrame


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Group a task's batches by split, returning each split's metadata columns and its lines in order."""

    def iter_split_chunks() -> Iterator[tuple[dict, pa.Array]]:
        for batch in filter(len, batches):
            key_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in _SPLIT_KEYS
                )
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            ):
                yield batch.drop_columns("line").slice(start, 1).to_pylist()[0], batch[
                    "line"
                ][start:end]

    return (
        (split, map(itemgetter(1), parts))
        for split, parts in groupby(iter_split_chunks(), itemgetter(0))
    )


def _compute_quote_transitions(lines: pa.Array, multi_line: bool) -> np.ndarray:
    """Return whether each line ends inside quotes when it starts outside them (row 0) or inside them (row 1)."""
    if not multi_line:
        return np.zeros((2, len(lines)), bool)
    return np.array(
        [
            np.asarray(pc.match_substring_regex(lines, pattern))
            for pattern in (_OPENS_QUOTE_PATTERN, _STAYS_QUOTED_PATTERN)
        ]
    )


def _ends_in_quotes(transitions: np.ndarray, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes.

    A line whose two transitions agree resets the state to that value. Any other line keeps or toggles it.
    """
    opens, stays_open = np.insert(transitions, 0, starts_in_quotes, axis=1)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    toggles = np.cumsum(opens)
    return ((toggles - toggles[last_reset] + opens[last_reset]) % 2 == 1)[1:]


def _drop_blank_lines(texts: pa.Array) -> pa.Array:
    return texts.filter(pc.invert(pc.is_in(texts, pa.array(_BLANK_LINES, texts.type))))


class _RecordAssembler:
    """Assembles a split's lines into records, buffering the lines of an incomplete record in ``pending``."""

    def __init__(self, starts_in_quotes: bool):
        self._is_open = starts_in_quotes
        self.pending: list[str] = []

    def cut(self, lines: pa.Array, transitions: np.ndarray) -> pa.Array:
        ends_in_quotes = _ends_in_quotes(transitions, self._is_open)
        self._is_open = ends_in_quotes[-1]
        if ends_in_quotes.all():
            self.pending += lines.to_pylist()
            return lines[:0]
        offsets = np.append(0, np.flatnonzero(~ends_in_quotes) + 1 + len(self.pending))
        lines = pa.concat_arrays([pa.array(self.pending, lines.type), lines])
        self.pending = lines[offsets[-1] :].to_pylist()
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines), pa.scalar("\n", lines.type)
        )


def _scan_quote_states(
    batches: Iterator[pa.RecordBatch], multi_line: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each split's final quote state for both initial states, plus any header in a file's first split."""
    for split, parts in _group_by_split(batches):
        states, has_text, header, assembler = (
            [False, True],
            False,
            "",
            _RecordAssembler(False),
        )
        for lines in parts:
            transitions = _compute_quote_transitions(lines, multi_line)
            states = [bool(_ends_in_quotes(transitions, state)[-1]) for state in states]
            has_text = has_text or len(_drop_blank_lines(lines)) > 0
            if split["split"] == 0 and not header:
                header = "".join(
                    _drop_blank_lines(assembler.cut(lines, transitions))[:1].to_pylist()
                )
        header = header.removesuffix("\r") if len(header) <= _MAX_HEADER_CHARS else ""
        summary = {
            "opens": states[0],
            "stays_open": states[1],
            "has_text": has_text,
            "header": header,
        }
        yield pa.RecordBatch.from_pylist([split | summary])


def _resolve_quote_states(quote_states_df: DataFrame) -> DataFrame:
    """Resolve ``starts_open`` for each split, and add its file's ``header`` and ``unclosed`` quote flag.

    Applies the same rule as ``_ends_in_quotes``, to splits instead of lines.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    reset_window = Window.partitionBy("file", "settlements").orderBy("split")
    return (
        quote_states_df.withColumn(
            "settlements", count_if(col("opens") == col("stays_open")).over(file_window)
        )
        .withColumn("ends_open", count_if("opens").over(reset_window) % 2 == 1)
        .withColumn("starts_open", lag("ends_open", 1, False).over(file_window))
        .withColumn(
            "unclosed", max_by("ends_open", "split").over(Window.partitionBy("file"))
        )
        .select(
            *_SPLIT_KEYS,
            "has_text",
            "starts_open",
            "unclosed",
            first("header").over(file_window).alias("header"),
        )
    )


def _collect_headers(splits_df: DataFrame) -> list[str]:
    """Return the distinct headers, ordered by first file. Raise on an unclosed quote or an incomplete header."""
    unclosed_file = F.min(when(col("unclosed"), col("file"))).alias("unclosed_file")
    headers_df = (
        splits_df.filter("has_text")
        .groupBy("header")
        .agg(F.min("file").alias("file"), unclosed_file)
    )
    header_rows = sorted(
        collect_small(headers_df, "different headers", _MAX_HEADERS),
        key=itemgetter("file"),
    )
    for row in header_rows:
        if row.unclosed_file:
            raise ValueError(
                f"{row.unclosed_file} ends within quotes; mend it, or read each line as a record"
            )
        if not row.header:
            raise ValueError(f"{row.file} does not begin with a complete header")
    return [row.header for row in header_rows]


def _iter_split_fragments(
    split: dict, parts: Iterator[pa.Array], multi_line: bool
) -> Iterator[tuple[str, pa.Array]]:
    """Yield ``(role, records)`` pairs for a split, excluding the header.

    The role is ``whole`` for complete records, and ``begins`` or ``continues`` for fragments at a split boundary.
    """
    assembler = _RecordAssembler(split["starts_open"])
    is_continuation = split["starts_open"]
    has_header = split["split"] == 0
    for lines in parts:
        records = _drop_blank_lines(
            assembler.cut(lines, _compute_quote_transitions(lines, multi_line))
        )
        if len(records):
            if is_continuation:
                yield "continues", records[:1]
            yield "whole", records[1:] if is_continuation or has_header else records
            is_continuation = has_header = False
    if assembler.pending:
        yield "continues" if is_continuation else "begins", pa.array(
            ["\n".join(assembler.pending)], lines.type
        )


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], multi_line: bool
) -> Iterator[pa.RecordBatch]:
    for split, parts in _group_by_split(batches):
        for role, records in _iter_split_fragments(split, parts, multi_line):
            metadata = split | {"role": role}
            types = {
                "file": records.type,
                "split": pa.int64(),
                "header_no": pa.int32(),
                "role": records.type,
            }
            columns = {
                name: pa.repeat(pa.scalar(metadata[name], types[name]), len(records))
                for name in types
            }
            yield pa.record_batch(columns | {"record": records})


def _merge_fragments(fragments_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Reassemble records that cross split boundaries and union them with the complete records."""
    complete_df = fragments_df.filter("role = 'whole'").select(
        "file", "header_no", "record"
    )
    is_record_start = col("role") == "begins"
    record_no = count_if(is_record_start).over(
        Window.partitionBy("file").orderBy("split", is_record_start)
    )
    partial_df = fragments_df.filter("role != 'whole'").withColumn(
        "bytes", octet_length("record")
    )
    by_record = partial_df.withColumn("record_no", record_no).groupBy(
        "file", "header_no", "record_no"
    )
    longest = (
        by_record.agg(F.sum("bytes").alias("bytes")).orderBy(desc("bytes")).first()
    )
    if not longest:
        return complete_df
    if longest.bytes > max_record_bytes:
        raise ValueError(f"a record in {longest.file} exceeds {max_record_bytes} bytes")
    sorted_fragments = array_sort(collect_list(struct("split", "record")))["record"]
    return complete_df.union(
        materialize(
            by_record.agg(array_join(sorted_fragments, "\n").alias("record")).drop(
                "record_no"
            ),
            "csv",
        )
    )


def read_csv_records(
    spark: SparkSession,
    path: Path,
    multi_line: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> CsvRecords:
    """Read and materialize the records of a CSV file or folder, regardless of how Spark splits the files.

    Lines end in LF or CRLF. Blank lines are skipped, and each file's first record is its header. An unclosed quote
    is an error because it would consume all later rows; so is a record that crosses splits and exceeds
    ``max_record_bytes``. With ``multi_line=False``, each line is a record and neither error can occur.
    """
    lines_df = read_lines_with_splits(spark, path)
    quote_states_df = lines_df.drop("row_id").mapInArrow(
        partial(_scan_quote_states, multi_line=multi_line), _QUOTE_STATE_SCHEMA
    )
    splits_df = materialize(_resolve_quote_states(quote_states_df), "csv-splits")
    headers = _collect_headers(splits_df)
    headers_df = create_local_df(
        spark, enumerate(headers), "header_no int, header string"
    )
    split_metadata_df = splits_df.join(headers_df, "header").select(
        *_SPLIT_KEYS, "header_no", "starts_open"
    )
    maybe_broadcast_df = broadcast_if_small(split_metadata_df, SPLITS_TO_BROADCAST)
    joined_df = lines_df.join(maybe_broadcast_df, _SPLIT_KEYS)
    if maybe_broadcast_df is split_metadata_df:
        joined_df = joined_df.repartition(*_SPLIT_KEYS).sortWithinPartitions(
            *_SPLIT_KEYS, "row_id"
        )
    fragments_df = materialize(
        joined_df.drop("row_id").mapInArrow(
            partial(_extract_fragments, multi_line=multi_line), _FRAGMENT_SCHEMA
        ),
        "csv",
    )
    file_name = (
        "url_decode(replace(substring_index(file, '/', -1), '+', '%2B')) AS file_name"
    )
    record = rtrim("record", lit("\r")).alias("record")
    return CsvRecords(
        headers,
        _merge_fragments(fragments_df, max_record_bytes).select(
            expr(file_name), "header_no", record
        ),
    )
