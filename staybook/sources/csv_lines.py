"""CSV parsing of export files stored one physical line per row.

The ``export_lines`` table holds the raw text of CSV export files: one row per
line with its file name and 1-based line number; line 1 of each file is the
header.  No field spans lines, so every line parses independently: a regular
expression splits it into fields on the executors, quotes are removed, and
missing-value tokens become nulls.  Nothing is collected except the distinct
header texts, which are schema metadata.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staybook.functions.nulls import null_if_token
from staybook.operators.common import broadcast_if_small
from staybook.shelter import NULL_TOKENS

# One CSV field followed by its comma: either a quoted field (inner quotes
# doubled) or a run of non-comma characters.  Lines get one comma appended, so
# every field, the last and empty ones included, ends in a comma and no match
# is ever empty.  Quoted text is matched without backtracking, however long it is.
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'

# File name prefixes of the two export kinds and the bronze table each loads.
EXPORT_KINDS = (("intakes_export_", "bronze_intakes"), ("outcomes_export_", "bronze_outcomes"))

# Headers of more files than this are joined by a shuffle instead of a broadcast.
MAX_BROADCAST_HEADERS = 200_000


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(line: Column, tokens=NULL_TOKENS) -> Column:
    """Array of the line's field values, unquoted, null tokens turned into nulls."""
    raw = _split(line)
    literals = [F.lit(t) for t in tokens]
    return F.transform(raw, lambda f: null_if_token(_unquote(f), literals=literals))


def _split(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), F.lit(1))


def _blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def parsed_records(lines: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Data lines of every file with their header: file_name, line_no,
    header (array of column names), fields (array of values).

    Blank lines are skipped.  A line with more fields than its header fails the
    job; a shorter line leaves the missing trailing fields null.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", _split(F.col("line")).alias("header_raw")
    )
    headers = headers.select("file_name", F.transform("header_raw", _unquote).alias("header"))
    data = lines.where((F.col("line_no") > 1) & ~_blank(F.col("line"))).select(
        "file_name", "line_no", csv_fields(F.col("line"), tokens).alias("fields")
    )
    joined = data.join(broadcast_if_small(headers, MAX_BROADCAST_HEADERS), "file_name")
    too_long = F.size("fields") > F.size("header")
    return joined.select(
        "file_name",
        "line_no",
        "header",
        F.when(
            too_long,
            F.raise_error(F.concat(F.lit("CSV line has more fields than its header: "), F.col("file_name"))),
        )
        .otherwise(F.col("fields"))
        .alias("fields"),
    )


def csv_scan_raw(lines: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Long form of the parsed files: one row per data line and header column
    (file_name, line_no, column_name, value)."""
    records = parsed_records(lines, tokens)
    return records.select(
        "file_name", "line_no", F.posexplode("header").alias("pos", "column_name"), "fields"
    ).select(
        "file_name",
        "line_no",
        "column_name",
        F.get(F.col("fields"), F.col("pos")).alias("value"),
    )


def load_bronze(lines: DataFrame, prefix: str, tokens=NULL_TOKENS, columns: Sequence[str] = ()) -> DataFrame:
    """Wide all-text table of every data record in files whose name starts with
    ``prefix``, with the header's column names (header order of the first file;
    columns found only in other files' headers follow).  Without such a file the
    table is empty and has the given ``columns``."""
    kind = lines.where(F.col("file_name").startswith(prefix))
    header_texts = [
        r[0]
        for r in kind.where(F.col("line_no") == 1)
        .select("line")
        .distinct()
        .orderBy("line")
        .collect()
    ]
    names: list[str] = []
    for text in header_texts:
        for name in _split_header_text(text):
            if name not in names:
                names.append(name)
    records = parsed_records(kind, tokens)
    names = names or list(columns)
    return records.select(
        *[
            F.get(F.col("fields"), F.array_position(F.col("header"), F.lit(n)).cast("int") - 1).alias(n)
            for n in names
        ]
    )


def file_row_counts(lines: DataFrame) -> DataFrame:
    """Data records per export file of a known kind: file_name, relation, rows_loaded."""
    relation = None
    for prefix, table in EXPORT_KINDS:
        cond = F.col("file_name").startswith(prefix)
        relation = F.when(cond, F.lit(table)) if relation is None else relation.when(cond, F.lit(table))
    return (
        lines.withColumn("relation", relation)
        .where(F.col("relation").isNotNull())
        .groupBy("file_name", "relation")
        .agg(F.count_if((F.col("line_no") > 1) & ~_blank(F.col("line"))).cast("long").alias("rows_loaded"))
    )


def _split_header_text(text: str) -> list[str]:
    # Header names on the driver: the same field rule, applied to the few
    # distinct header texts only.
    out = []
    for m in re.finditer(FIELD_PATTERN, text + ","):
        f = m.group(1)
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out
