"""Bronze typing: feed text -> declared types, with rescued values and file lineage.

The same functions serve the batch path (reading feed tables) and the streaming
path (reading landing files), so both produce identical bronze rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.parse import exact_date, plain_boolean, plain_double, plain_int
from shoplake.sources.feeds import Feed

_TEXT_PARSERS = {
    "date": exact_date, "double": plain_double, "int": plain_int, "boolean": plain_boolean,
}
CORRUPT_COLUMN = "_corrupt_record"
_STRING_MAP = T.MapType(T.StringType(), T.StringType())


def _json_or_null(m: Column) -> Column:
    return F.when(F.size(m) > 0, F.to_json(m))


def type_csv_columns(raw: DataFrame, feed: Feed, corrupt: Column | None = None) -> DataFrame:
    """Parse a CSV feed's text columns strictly into the declared types.

    A field whose text does not parse becomes NULL and is kept, by column name with
    its original text, in ``_rescued_data`` (NULL when nothing failed). A ragged line
    that the CSV reader could not split is kept whole under ``_line``.
    """
    typed, entries = [], []
    for name, kind in feed.columns:
        text = F.col(name)
        if kind == "string":
            typed.append(text.alias(name))
            continue
        value = _TEXT_PARSERS[kind](text)
        typed.append(value.alias(name))
        entries += [F.lit(name), F.when(text.isNotNull() & value.isNull(), text)]
    failed = F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull()) if entries \
        else F.create_map().cast(_STRING_MAP)
    if corrupt is not None:
        failed = F.map_concat(failed, F.map_filter(F.create_map(F.lit("_line"), corrupt),
                                                    lambda k, v: v.isNotNull()))
    return raw.select(*typed, _json_or_null(failed).alias("_rescued_data"), *_passthrough(raw))


def _colons(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(":")))


def type_json_lines(lines: DataFrame, feed: Feed, value_col: str = "value") -> DataFrame:
    """Parse JSON lines into the declared schema.

    A value whose JSON type does not fit its column is NULL in the column; it goes to
    ``_rescued_data`` together with any key the schema lacks. A line that is not a
    JSON object is kept whole under ``_line``.
    """
    value = F.col(value_col)
    # Selects of their own keep Spark from parsing the line again for every use below.
    lines = lines.select("*", F.from_json(value, feed.schema).alias("_parsed"))
    parsed, as_map, whole = F.col("_parsed"), F.col("_fields"), F.col("_whole")
    # Every key comes with a colon. If the line has no colons but those of the filled columns and their texts, nothing
    # is left to rescue. Only other lines are read key by key, also those that may hold an escaped colon.
    filled = sum((F.when(parsed[c].isNotNull(), 1).otherwise(0) for c in feed.column_names), F.lit(0))
    texts = F.concat_ws("", *[parsed[c] for c, kind in feed.columns if kind == "string"])
    lines = lines.select("*", ((filled > 0) & (_colons(value) == filled + _colons(texts))
                               & ~value.contains("\\u003")).alias("_whole"))
    lines = lines.select("*", F.from_json(F.when(~whole, value), _STRING_MAP).alias("_fields"))
    declared = [F.lit(c) for c in feed.column_names]
    unknown = F.map_filter(as_map, lambda k, v: ~k.isin(*declared))
    entries = []
    for name, kind in feed.columns:
        if kind != "string":
            entries += [F.lit(name), F.when(as_map[name].isNotNull() & parsed[name].isNull(), as_map[name])]
    failed = F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull()) if entries \
        else F.create_map().cast(_STRING_MAP)
    rescued = F.when(whole, None).when(as_map.isNull(), F.to_json(F.create_map(F.lit("_line"), value))) \
        .otherwise(_json_or_null(F.map_concat(unknown, failed)))
    return lines.select(*[parsed[c].alias(c) for c in feed.column_names],
                        rescued.alias("_rescued_data"), *_passthrough(lines, exclude={value_col}))


def _passthrough(df: DataFrame, exclude: set | None = None) -> list[Column]:
    """Lineage columns already attached upstream (kept after the feed columns)."""
    keep = [c for c in ("source_file", "file_mod_time", "ingested_at") if c in df.columns]
    return [F.col(c) for c in keep if not exclude or c not in exclude]


def with_file_lineage(df: DataFrame) -> DataFrame:
    """Add ``source_file``, ``file_mod_time`` (from the hidden file metadata) and ``ingested_at``."""
    return df.select("*",
                     F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_modification_time").alias("file_mod_time"),
                     F.current_timestamp().alias("ingested_at"))


def bronze_from_table(table: DataFrame, feed: Feed) -> DataFrame:
    """Bronze rows from a feed table whose rows are landed lines.

    CSV feeds hold text (an empty field means NULL) and are parsed strictly; JSON
    feeds already carry JSON types and only need their declared types. Lineage comes
    from the table's ``source_file`` and ``file_mod_time``; ``ingested_at`` is now.
    """
    lineage = [F.col("source_file"), F.col("file_mod_time").cast("timestamp").alias("file_mod_time"),
               F.current_timestamp().alias("ingested_at")]
    if feed.fmt == "csv":
        text = table.select(*[F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in feed.column_names],
                            *lineage)
        return type_csv_columns(text, feed)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in feed.schema.fields]
    return table.select(*cols, F.lit(None).cast("string").alias("_rescued_data"), *lineage)


# The lineage and rescue steps under the names the ingestion API uses.
ingest_lineage = with_file_lineage


def ingest_rescued(raw: DataFrame, feed: Feed) -> DataFrame:
    """Type raw feed rows, keeping values that do not fit in ``_rescued_data``: text
    columns for CSV feeds, a ``value`` line for JSON feeds."""
    return type_csv_columns(raw, feed) if feed.fmt == "csv" else type_json_lines(raw, feed)
