"""Results files with bookmaker odds, landed as raw CSV bytes.

Each row of ``result_files`` is one fetch of one file
``landing/results/<season code>/<league code>.csv``.  The bytes are
ISO-8859-1 CSV with a header line.  Layouts differ between seasons (extra
columns, odds columns in another order), so every field is bound by its
header name, per file, never by position.

Parsing stays inside the JVM: the content is decoded, split into lines and
fields with built-in string functions, and each wanted column is looked up by
the position of its name in that file's own header.  No CSV reader is opened
per file and no Python runs per line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.columns import clean_double, day_first_date, season_from_code

PATH_PATTERN = r"^landing/results/([^/]+)/([^/]+)\.csv$"

# Results columns kept from the files, with their typed names.
RESULT_COLUMNS = ("Date", "HomeTeam", "AwayTeam", "FTR", "B365H", "B365D", "B365A")

# A comma that is not inside a double-quoted field.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

RESULTS_DDL = ("league string, season string, date date, home_team string, "
               "away_team string, result string, B365H double, B365D double, "
               "B365A double")


@dataclass
class ParsedResults:
    """Typed results rows and the lines held back from them."""

    results: DataFrame
    quarantine: DataFrame


def with_file_keys(files: DataFrame, league_codes: DataFrame) -> DataFrame:
    """Add league code, season code, season and league (null if unknown)."""
    codes = league_codes.select(F.col("code").alias("_code"), "league")
    out = (files
           .withColumn("season_code", F.regexp_extract("path", PATH_PATTERN, 1))
           .withColumn("league_code", F.regexp_extract("path", PATH_PATTERN, 2))
           .withColumn("season", season_from_code(F.col("season_code"))))
    return out.join(codes, out["league_code"] == codes["_code"], "left").drop("_code")


def latest_fetches(result_files: DataFrame) -> DataFrame:
    """One row per path: its newest fetch's content and the fetch count.

    ``max_by`` aggregates partially before the shuffle, so at most one copy
    of each file's bytes per map task crosses the network.
    """
    return (result_files
            .groupBy("path")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.max("fetched_at").alias("fetched_at"),
                 F.max_by("content", "fetched_at").alias("content")))


def _lines(content: Column) -> Column:
    """Decoded lines; CRLF and LF alike, a final line ending adds no line."""
    text = F.decode(content, "ISO-8859-1")
    text = F.regexp_replace(text, r"\r?\n\z", "")
    return F.split(text, r"\r?\n", -1)


def _fields(line: Column) -> Column:
    """Split one CSV line into fields, honouring double-quoted fields."""
    plain = F.split(line, ",", -1)
    quoted = F.transform(
        F.split(line, _FIELD_SPLIT, -1),
        lambda f: F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
                         F.replace(F.substring(f, F.lit(2), F.length(f) - 2),
                                   F.lit('""'), F.lit('"')))
                   .otherwise(f))
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(plain)


def field(fields: Column, header: Column, name: str) -> Column:
    """The field under header ``name``; null when the file lacks it."""
    return F.get(fields, F.array_position(header, F.lit(name)).cast("int") - 1)


def file_header(content: Column) -> Column:
    """The column names in a file's first line."""
    return F.transform(_fields(F.get(_lines(content), F.lit(0))), F.trim)


def _blank_to_null(value: Column) -> Column:
    return F.when(value != "", value)


def _all_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file in ``files``, header line included.

    The header is split once per file, before the lines are exploded, so
    each line is parsed once and binds its fields to its own file's header.
    """
    keep = [c for c in files.columns if c != "content"]
    exploded = (files
                .select(*keep, _lines(F.col("content")).alias("_lines"))
                .select(*keep,
                        F.transform(_fields(F.get(F.col("_lines"), 0)), F.trim).alias("header"),
                        F.posexplode(F.col("_lines")).alias("_pos", "line")))
    fields = _fields(F.col("line"))
    return (exploded
            .withColumn("line_no", (F.col("_pos") + 1).cast("int"))
            .withColumn("fields", fields)
            .withColumn("is_empty", F.forall(F.col("fields"), lambda f: f == ""))
            .withColumn("date_text", F.trim(field(F.col("fields"), F.col("header"), "Date")))
            .withColumn("date", day_first_date(F.col("date_text"))))


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line after the header of each file in ``files``.

    Keeps every column of ``files`` except the content, and adds
    ``line_no`` (1-based line in the file, the header being line 1),
    ``line`` (the text), ``fields``, ``header``, ``is_empty`` and the parsed
    ``date``.
    """
    return _all_lines(files).where(F.col("_pos") > 0).drop("_pos")


def typed_results(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed results columns from parsed data lines."""
    f, h = F.col("fields"), F.col("header")
    return lines.select(
        "league", "season", "date",
        _blank_to_null(field(f, h, "HomeTeam")).alias("home_team"),
        _blank_to_null(field(f, h, "AwayTeam")).alias("away_team"),
        _blank_to_null(field(f, h, "FTR")).alias("result"),
        clean_double(field(f, h, "B365H")).alias("B365H"),
        clean_double(field(f, h, "B365D")).alias("B365D"),
        clean_double(field(f, h, "B365A")).alias("B365A"),
        *extra)


def parse_fetches(fetches: DataFrame, league_codes: DataFrame,
                  extra: tuple[str, ...] = ()) -> ParsedResults:
    """Parse chosen fetches (path, content, ...) into results and quarantine.

    Files whose league code is unknown yield nothing.  Lines whose fields
    are all empty are skipped; lines with an empty or unparseable Date are
    quarantined with path and line number.
    """
    keyed = with_file_keys(fetches, league_codes).where(F.col("league").isNotNull())
    lines = file_lines(keyed).where(~F.col("is_empty"))
    results = typed_results(lines.where(F.col("date").isNotNull()), extra)
    quarantine = (lines.where(F.col("date").isNull())
                  .select("path", "league", "season", "line_no", "line",
                          F.when(F.coalesce(F.col("date_text"), F.lit("")) == "",
                                 F.lit("empty date"))
                           .otherwise(F.lit("unparseable date")).alias("reason")))
    return ParsedResults(results, quarantine)


def ingest_results(result_files: DataFrame, league_codes: DataFrame) -> ParsedResults:
    """Typed results from the newest fetch of every landed file."""
    return parse_fetches(latest_fetches(result_files), league_codes)


def fetch_inventory(result_files: DataFrame, league_codes: DataFrame) -> DataFrame:
    """Per path: fetch count, newest fetch time and its line counts.

    The newest fetch of each path is exploded into lines (header kept, so a
    file with no data lines still yields a row) and counted per path.  The
    lines come from one input row, so partial aggregation folds them back
    to one row per path inside the task that exploded them.
    """
    latest = with_file_keys(latest_fetches(result_files), league_codes)
    body = F.col("_pos") > 0
    data = body & ~F.col("is_empty")
    return (_all_lines(latest)
            .groupBy("path", "league", "season", "fetches", "fetched_at")
            .agg(F.count(F.when(body, 1)).alias("lines"),
                 F.count(F.when(body & F.col("is_empty"), 1)).alias("empty_lines"),
                 F.count(F.when(data & F.col("date").isNotNull(), 1)).alias("data_lines"),
                 F.count(F.when(data & F.col("date").isNull(), 1)).alias("bad_date_lines"))
            .select("path", "league", "season", "fetches",
                    F.col("fetched_at").alias("latest_fetched_at"),
                    "lines", "empty_lines", "data_lines", "bad_date_lines"))
