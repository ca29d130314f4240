"""Parse CSV files from a DataFrame of lines: ``source_dir``, ``file_name``, ``line_no`` and ``line_text``.

Parsing has two steps. Lines are assembled into *records*, each with a file key, a ``place`` (its sort key in the file)
and its ``text``. Then each file's header maps record fields to columns. Neither step needs a whole file in one task.

Fields are split with built-in string functions rather than ``from_csv``, which needs the number of fields in
advance, fails on very long rows and keeps an opening quote at the very end of a line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_zero
from tillhouse.operators.columns import select_without_inlining
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize

FILE_KEY = ["source_dir", "file_name"]
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Lines per block: the number of consecutive lines a task may need to hold in memory at once.
BLOCK_LINES = 8192

# A field is quoted only if it starts with a quote; inside it, quotes are escaped by doubling. The quantifiers are
# possessive, so matching takes linear time and constant stack space regardless of field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+[^,\n]*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\n]*+'
_ALL_QUOTES_CLOSED = rf"^{_CLOSED_FIELD}(?:[,\n]{_CLOSED_FIELD})*+\z"
# Matches the last unescaped quote and the rest of its line.
_UNCLOSED_QUOTE_PATTERN = rf'(?<!")(?:"")*+"(?:[^"\n]++|"")*+(?={_QUOTED_TEXT}\z)'

_LAST_IN_BLOCK = -1


def parse_single_line_records(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line as a record. An embedded carriage return or line feed also ends a record."""
    parts = F.posexplode(
        F.split(_normalize_line_endings(F.col("line_text")), "\n")
    ).alias("part", "text")
    records = lines.select(*FILE_KEY, "line_no", parts).select(
        *FILE_KEY, F.struct("line_no", "part").alias("place"), "text"
    )
    return records.filter(F.trim("text") != "")


def parse_multi_line_records(
    lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Parse records whose quoted fields may span lines, normalizing each embedded line break to a line feed.

    An unclosed quote is closed at the end of its line. The block size does not affect the records.
    """
    line = F.when(F.col("line_no") == 1, _strip_bom(F.col("line_text"))).otherwise(
        F.col("line_text")
    )
    block = F.expr(f"line_no div {block_lines}")
    return parse_block_records(
        lines.withColumns({"line_text": _normalize_line_endings(line), "block": block})
    )


def parse_block_records(lines: DataFrame) -> DataFrame:
    """Like ``parse_multi_line_records``, for lines that already have a ``block`` key that sorts in file order.

    Whether a line starts inside quotes depends on all preceding lines. Each block therefore computes its final quote
    state for both initial states, and only those flags are propagated through the file. Blocks are then split
    independently, and only records that may cross a block boundary are shuffled again.
    """
    # The optimizer would infer this filter for only one of the two consumers of the blocks, preventing shuffle reuse.
    valid_lines = lines.filter(
        F.col("source_dir").isNotNull() & F.col("file_name").isNotNull()
    )
    blocks = valid_lines.groupBy(*FILE_KEY, "block").agg(
        _concat_lines(F.col("line_text"), order="line_no")
    )
    fragments = _split_blocks(
        blocks.join(_find_blocks_inside_quotes(blocks), [*FILE_KEY, "block"], "left")
    )
    fragments = materialize(fragments, "record-pieces")

    at_boundary = F.col("place.index") == _LAST_IN_BLOCK
    merged_records = (
        fragments.filter(at_boundary)
        .groupBy(*FILE_KEY, "place")
        .agg(_concat_lines(F.col("text"), order="block"))
    )
    return (
        fragments.filter(~at_boundary)
        .drop("block")
        .unionByName(merged_records)
        .filter(F.trim("text") != "")
    )


def extract_headers(records: DataFrame) -> DataFrame:
    """Return the ``header_place`` and the trimmed, lowercase column ``names`` of each file that has a header."""
    first_records = (
        records.filter(F.rtrim("text") != BYTE_ORDER_MARK)
        .groupBy(*FILE_KEY)
        .agg(F.min(F.struct("place", "text")).alias("header"))
    )

    def normalize_column_name(field: Column) -> Column:
        return F.lower(F.regexp_replace(field, r"(?U)^\s+|\s+\z", ""))

    column_names = F.transform(
        _split_fields(_strip_bom(F.col("header.text"))), normalize_column_name
    )
    return first_records.select(
        *FILE_KEY,
        F.col("header.place").alias("header_place"),
        column_names.alias("names"),
    )


def read_records(
    records: DataFrame, columns: Sequence[str], headers: DataFrame | None = None
) -> DataFrame:
    """Split the records after each header into ``columns``, keeping the file key.

    Empty fields are null, as are columns missing from a header or a short record. Duplicate column names resolve to
    the first. Pass materialized ``headers`` to avoid extracting them again for each table.
    """
    if headers is None:
        headers = materialize(extract_headers(records), "headers")
    positions = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in columns)
    )
    layouts = headers.select(*FILE_KEY, "header_place", positions.alias("positions"))
    data_records = lookup(records, layouts, FILE_KEY).filter(
        F.col("place") > F.col("header_place")
    )
    with_fields = data_records.withColumn("fields", _split_fields(F.col("text")))
    values = {
        name: F.get("fields", F.col("positions")[index])
        for index, name in enumerate(columns)
    }
    return with_fields.select(
        *FILE_KEY,
        *(F.nullif(value, F.lit("")).alias(name) for name, value in values.items()),
    )


def _split_fields(record: Column) -> Column:
    """Split a record on commas outside quotes and unquote the fields. Records without quotes use a plain split."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'^"({_QUOTED_TEXT})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")


def _normalize_line_endings(line: Column) -> Column:
    """Drop a trailing CR and convert embedded CRLF and CR to LF."""
    normalized = F.translate(F.regexp_replace(line, r"\r(?=\n|\z)", ""), "\r", "\n")
    return F.when(line.contains("\r"), normalized).otherwise(line)


def _concat_lines(text: Column, order: str) -> Column:
    sorted_lines = F.sort_array(F.collect_list(F.struct(order, text.alias("text"))))
    return F.array_join(sorted_lines["text"], "\n").alias("text")


def _find_blocks_inside_quotes(blocks: DataFrame) -> DataFrame:
    """Find blocks that continue an earlier record (``begun_in``) or contain an unclosed quote (``never_closes``)."""
    # Prepend a quote to parse the block as if it started inside a quoted field.
    quote_prefixed = F.concat(F.lit('"'), F.col("text"))
    block_flags = blocks.select(
        *FILE_KEY,
        "block",
        (~F.col("text").rlike(_ALL_QUOTES_CLOSED)).alias("opens"),
        (~quote_prefixed.rlike(_ALL_QUOTES_CLOSED)).alias("stays_open"),
        quote_prefixed.rlike(rf"^{_RECORD}\n").alias("starts_another"),
        (~F.col("text").rlike(rf"^{_QUOTED_TEXT}\z")).alias("has_lone_quote"),
    )
    file_window = Window.partitionBy(*FILE_KEY).orderBy("block")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # A block resets the quote state if its end state is independent of its start. Later "opens" blocks toggle it.
    flip = F.col("opens").cast("long")
    resets_state = F.col("opens") == F.col("stays_open")
    flips_since_reset = F.col("flips") - coalesce_zero(
        F.max(F.when(resets_state, F.col("flips") - flip)).over(running_window)
    )
    begins_record = ~F.col("starts_open") | F.col("starts_another")
    # If a file ends inside a quoted field, that field was opened by the file's last unescaped quote.
    last_quote_block = F.max(F.when(F.col("has_lone_quote"), F.col("block"))).over(
        unbounded_window
    )
    quote_states = (
        block_flags.withColumn("flips", F.sum(flip).over(running_window))
        .withColumn("ends_open", flips_since_reset.bitwiseAND(1) == 1)
        .withColumn("starts_open", F.lag("ends_open", default=False).over(file_window))
        .withColumn(
            "begun_in",
            F.max(F.when(begins_record, F.col("block"))).over(preceding_window),
        )
        .withColumn(
            "unclosed_in",
            F.when(F.last("ends_open").over(unbounded_window), last_quote_block),
        )
    )
    continues_record = F.col("starts_open") & (
        F.col("block") <= F.coalesce("unclosed_in", "block")
    )
    has_unclosed_quote = F.col("block") == F.col("unclosed_in")
    return quote_states.filter(continues_record | has_unclosed_quote).select(
        *FILE_KEY,
        "block",
        F.when(continues_record, F.col("begun_in")).alias("begun_in"),
        has_unclosed_quote.alias("never_closes"),
    )


def _split_blocks(blocks: DataFrame) -> DataFrame:
    """Split each block into records or record fragments, each keyed by the record's ``place``.

    Records are indexed from the end of their block, so a continuation always belongs to index -1 of ``begun_in``.
    """
    continues_record = F.col("begun_in").isNotNull()
    repaired_text = F.when(
        F.col("never_closes"), F.regexp_replace("text", _UNCLOSED_QUOTE_PATTERN, '$0"')
    ).otherwise(F.col("text"))
    prefixed_text = F.concat(
        F.when(continues_record, '\n"').otherwise("\n"), repaired_text
    )
    record_texts = F.regexp_extract_all(prefixed_text, F.lit(rf"\n({_RECORD})")).alias(
        "texts"
    )
    parsed_blocks = select_without_inlining(
        blocks, *FILE_KEY, "block", "begun_in", record_texts
    ).withColumn("count", F.size("texts"))
    fragments = parsed_blocks.select(
        *FILE_KEY,
        "block",
        "begun_in",
        "count",
        F.posexplode("texts").alias("index", "text"),
    )

    is_continuation = continues_record & (F.col("index") == 0)
    local_position = F.struct("block", (F.col("index") - F.col("count")).alias("index"))
    origin_position = F.struct(
        F.col("begun_in").alias("block"), F.lit(_LAST_IN_BLOCK).alias("index")
    )
    return fragments.select(
        *FILE_KEY,
        "block",
        F.when(is_continuation, origin_position)
        .otherwise(local_position)
        .alias("place"),
        F.when(is_continuation, F.substr("text", F.lit(2)))
        .otherwise(F.col("text"))
        .alias("text"),
    )
