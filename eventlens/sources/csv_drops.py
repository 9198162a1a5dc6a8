"""CSV export files, or their lines stored one per row, parsed with Spark expressions.

Each file's first line is its header (``user_id,event_type,timestamp`` and
optionally ``channel``).  Lines lose one trailing carriage return, line 1 loses
a leading byte-order mark, and empty lines are skipped.  Fields split on commas
outside double quotes.  A quoted field loses its quotes and ``""`` becomes one
quote.  Empty fields are NULL; the text ``NA`` is not.

A line is accepted when its field count equals the header's, ``user_id`` is
empty or a signed 64-bit decimal integer, and ``timestamp`` is empty or a
readable event time.  The first failing rule names a rejected line's reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import lower_text, parse_event_time
from eventlens.schema import CHANNEL_LABELS, CSV_DROPS_SCHEMA

# A field after its comma: text outside quotes, and quoted parts that may hold commas.
_FIELD_AFTER_COMMA = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'

# A field wrapped in quotes loses them, and a doubled quote inside becomes one.
_UNQUOTE_FIELDS = """
transform(raw_fields, f -> CASE
  WHEN length(f) >= 2 AND startswith(f, '"') AND endswith(f, '"')
  THEN replace(substring(f, 2, length(f) - 2), '""', '"')
  ELSE f END)
"""

_SIGNED_INTEGER = r"^[+-]?\d+\z"


def read_csv_drops(spark: SparkSession, path: str) -> DataFrame:
    """Scan the stored CSV lines with their fixed schema."""
    return spark.read.schema(CSV_DROPS_SCHEMA).parquet(path)


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV files below ``path``: file_name, line_no (1 for the header), line.

    A quote opens a field only at its start, and a line feed inside an open field belongs to
    its record.  If no later quote closes the field, the opening one was a stray: its record
    ends with its line.  So one damaged value never takes other records with it.

    Large files are read in blocks by several tasks.  Whether a block begins inside a field
    follows from a short summary of each block before it, and so do its record numbers.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value"),
        *_quote_effects(F.col("value")),
    )
    lines = _composed(lines, ["file_name", "block"], "place")
    in_block = Window.partitionBy("file_name", "block").orderBy("place")
    in_file = Window.partitionBy("file_name").orderBy("block")
    # What follows a row is read backwards: a frame that ends with the partition is computed anew for every row.
    block_backwards = Window.partitionBy("file_name", "block").orderBy(F.desc("place"))
    file_backwards = Window.partitionBy("file_name").orderBy(F.desc("block"))
    blocks = lines.groupBy("file_name", "block").agg(
        F.max_by("through", "place").alias("whole"), F.min_by("closes", F.when(F.col("closes").isNotNull(), F.col("place"))).alias("closes")
    )
    blocks = _composed(blocks.select("file_name", "block", "closes", "whole.*"), ["file_name"], "block").select(
        "file_name",
        "block",
        _after(F.lag("through").over(in_file), F.lit(False)).alias("begins_open"),
        F.last("closes", ignorenulls=True).over(file_backwards.rowsBetween(Window.unboundedPreceding, -1)).alias("later_closes"),
    )
    is_open = _after(F.lag("through").over(in_block), F.col("begins_open"))
    closed_later = F.last("closes", ignorenulls=True).over(block_backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    continues = is_open & F.coalesce(closed_later, F.col("later_closes"), F.lit(False))
    records = lines.join(blocks, ["file_name", "block"]).select("file_name", "block", "place", "value", (~continues).cast("long").alias("begins"))

    counts = records.groupBy("file_name", "block").agg(F.sum("begins").alias("records"))
    before = F.coalesce(F.sum("records").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = records.join(counts.select("file_name", "block", before.alias("before")), ["file_name", "block"])
    numbered = numbered.withColumn("line_no", F.col("before") + F.sum("begins").over(in_block))
    parts = F.sort_array(F.collect_list(F.struct("block", "place", "value")))
    return numbered.groupBy("file_name", "line_no").agg(F.array_join(parts["value"], "\n").alias("line"))


# What stands between the quotes of a field, and fields that end within their line.  A quote
# closes a field if a comma or the line's end follows; a doubled one is part of the text.
_FIELD_END = r"(?=,|\r?\z)"
_QUOTED = r'[^"]*+(?:(?:""|"(?!"|,|\r?\z))[^"]*+)*+'
_WHOLE_FIELD = rf'(?:"{_QUOTED}"{_FIELD_END}|(?!")[^,]*+)'
_LEFT_OPEN = rf'(?:{_WHOLE_FIELD},)*+"{_QUOTED}\z'
# The rest of a field that an earlier line left open, up to the first quote that is not doubled.
_REST = r'\A[^"]*+(?:""[^"]*+)*+'


def _quote_effects(line: Column) -> list[Column]:
    """What a line does to a field: ``closes`` one left open before it, ``fixed`` or ``turns`` the state after it.

    ``closes`` is null if the line has no quote that could tell, and false if its first
    quotes begin a field of their own, which shows that no field was open.  ``fixed``
    is whether a field is open after the line whatever was before; where that depends on
    the state before, it is null, and ``turns`` tells whether the line reverses that state.
    """
    has = lambda pattern: line.rlike(pattern)
    plain = ~F.contains(line, F.lit('"'))
    opens = F.when(plain, False).otherwise(has(rf"\A{_LEFT_OPEN}"))
    empty_field = has(r'\A(?:[^"]*,)?""' + _FIELD_END)
    closes = F.when(plain, None).when(empty_field, False).when(has(rf"{_REST}\z"), None).otherwise(has(rf'{_REST}"{_FIELD_END}'))
    after_open = F.when(closes.isNull(), True).when(closes, has(rf'{_REST}",{_LEFT_OPEN}')).otherwise(opens)
    return [closes.alias("closes"), F.when(opens == after_open, opens).alias("fixed"), (opens & ~after_open).alias("turns")]


def _composed(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Adds ``through``: the joint effect (fixed, turns) of each row and all before it within its keys."""
    upto = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.withColumn("_turns", F.sum(F.col("turns").cast("int")).over(upto))
    last = F.last(F.when(F.col("fixed").isNotNull(), F.struct("fixed", "_turns")), ignorenulls=True).over(upto)
    since = (F.col("_turns") - F.coalesce(F.col("_last._turns"), F.lit(0))) % 2 == 1
    through = F.struct((F.col("_last.fixed") != since).alias("fixed"), since.alias("turns"))
    return counted.withColumn("_last", last).withColumn("through", through).drop("_turns", "_last")


def _after(through: Column, start: Column) -> Column:
    """The state that an effect leads to from ``start``; ``start`` itself where there is none."""
    return F.coalesce(through["fixed"], through["turns"] != start, start)


def _split(df: DataFrame) -> DataFrame:
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), "body"), F.lit(_FIELD_AFTER_COMMA), 1)
    return df.withColumn("raw_fields", raw_fields).withColumn("fields", F.expr(_UNQUOTE_FIELDS))


def _field(fields: Column, position: Column) -> Column:
    """Field at a 1-based position, NULL when the position is 0 or NULL; empty text is NULL."""
    value = F.when(position > 0, F.element_at(fields, position.cast("int")))
    return F.nullif(value, F.lit(""))


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its parsed fields, validation status and reason.

    Columns: file_name, line_no, line, has_channel, user_id, event_type, timestamp,
    channel, reason (NULL for accepted lines).
    """
    body = F.col("line")
    body = F.when(body.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(body)
    with_body = lines.withColumn("body", body)

    header_body = F.when(
        F.col("body").startswith("\ufeff"), F.expr("substring(body, 2)")
    ).otherwise(F.col("body"))
    headers = _split(
        with_body.where(F.col("line_no") == 1).select("file_name", header_body.alias("body"))
    ).select(
        "file_name",
        F.size("fields").alias("header_width"),
        F.array_position("fields", "user_id").alias("pos_user"),
        F.array_position("fields", "event_type").alias("pos_type"),
        F.array_position("fields", "timestamp").alias("pos_time"),
        F.array_position("fields", "channel").alias("pos_channel"),
    )

    data = _split(with_body.where((F.col("line_no") > 1) & (F.col("body") != "")))
    joined = data.join(headers, "file_name", "left")

    user_text = _field(F.col("fields"), F.col("pos_user"))
    time_text = _field(F.col("fields"), F.col("pos_time"))
    user_ok = user_text.isNull() | (
        user_text.rlike(_SIGNED_INTEGER) & user_text.try_cast("long").isNotNull()
    )
    parsed_time = parse_event_time(time_text)
    time_ok = time_text.isNull() | parsed_time.isNotNull()
    width_ok = F.coalesce(F.size("fields") == F.col("header_width"), F.lit(False))
    reason = (
        F.when(~width_ok, F.lit("field_count"))
        .when(~user_ok, F.lit("bad_user_id"))
        .when(~time_ok, F.lit("bad_timestamp"))
    )
    return joined.select(
        "file_name",
        "line_no",
        "line",
        F.coalesce(F.col("pos_channel") > 0, F.lit(False)).alias("has_channel"),
        F.when(width_ok, user_text.try_cast("long")).alias("user_id"),
        F.when(width_ok, lower_text(_field(F.col("fields"), F.col("pos_type")))).alias("event_type"),
        F.when(width_ok, parsed_time).alias("timestamp"),
        F.when(width_ok, _field(F.col("fields"), F.col("pos_channel"))).alias("channel"),
        reason.alias("reason"),
    )


def csv_events(parsed: DataFrame) -> DataFrame:
    """Accepted lines as processed events: file_name, line_no, user_id, event_type, timestamp, channel."""
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "user_id", "event_type", "timestamp", "channel"
    )


def csv_rejects(parsed: DataFrame) -> DataFrame:
    """Quarantine of rejected lines: file_name, line_no, reason, line (raw text)."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def assign_missing_channels(parsed: DataFrame, seed: int = 42) -> DataFrame:
    """Channel per accepted line; files without a channel column get a uniform label.

    The label comes from a 64-bit hash of (file_name, line_no) and the seed, so it is
    independent per row, uniform over the three labels and the same on every run.
    """
    labels = F.array(*[F.lit(label) for label in CHANNEL_LABELS])
    bucket = F.pmod(F.xxhash64(F.col("file_name"), F.col("line_no"), F.lit(seed)), F.lit(len(CHANNEL_LABELS)))
    drawn = F.element_at(labels, (bucket + 1).cast("int"))
    return parsed.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        F.when(F.col("has_channel"), F.col("channel")).otherwise(drawn).alias("channel"),
    )
