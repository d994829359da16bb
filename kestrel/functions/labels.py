"""Column expressions of the label report: label parsing, formatting, category mapping.

All of them are native Spark expressions (no Python per row), so they stay inside
whole-stage code generation.  :func:`register_label_functions` also makes them
callable by name from Spark SQL as temporary SQL functions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Strict JSON: Spark's JSON reader otherwise accepts single-quoted strings and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Raw channel name -> reported category.  Matching is exact (case and spaces count);
# every other value, NULL included, becomes DEFAULT_CATEGORY.
CATEGORY_MAP = {
    "news_entertainment": "entertainment",
    "news_entertainme": "entertainment",
    "movie": "entertainment",
    "news_tech": "technology",
    "digital": "technology",
    "news_game": "game",
}
DEFAULT_CATEGORY = "other"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_array(text) -> Column:
    """Parse JSON text that must be exactly one JSON array into ``array<string>``.

    String elements are decoded, numbers and nested values become their JSON text and
    JSON ``null`` becomes NULL.  Anything else - NULL, empty text, single quotes,
    unclosed arrays, or any content after the closing bracket - gives NULL.

    Spark's JSON parser stops after the first complete value, so trailing content is
    detected by parsing the text twice more in two different wrappers: ``{"v": <text>}``
    only parses if what follows the array can continue an object, and ``[<text>]``
    only has exactly one element if what follows can close an array; no text
    satisfies both unless nothing but white space follows the array.
    """
    t = _col(text)
    in_object = F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), "struct<v: array<string>>", STRICT_JSON)
    in_array = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<string>", STRICT_JSON)
    return F.when(F.size(in_array) == 1, in_object.getField("v"))


def parse_label_arrays(df: DataFrame, col: str, on_error: str = "null", alias: str | None = None) -> DataFrame:
    """Replace (or add as ``alias``) the JSON label text column by its parsed array.

    ``on_error="null"`` turns unparseable text into NULL; ``"raise"`` fails the job.
    """
    parsed = label_array(col)
    if on_error == "raise":
        parsed = F.when(parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("label is not a JSON array: "), F.coalesce(F.col(col), F.lit("NULL"))))
        )
    elif on_error != "null":
        raise ValueError("on_error must be 'null' or 'raise'")
    return df.withColumn(alias or col, parsed)


def label_text(arr) -> Column:
    """Compact JSON text of a string array: no spaces, non-ASCII left unescaped."""
    return F.to_json(_col(arr))


def format_label_arrays(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    return df.withColumn(alias or col, label_text(col))


def category_of(raw, mapping: dict[str, str] | None = None, default: str = DEFAULT_CATEGORY) -> Column:
    """Fold raw channel names into report categories by exact match."""
    mapping = CATEGORY_MAP if mapping is None else mapping
    c = _col(raw)
    expr = None
    for target in dict.fromkeys(mapping.values()):
        sources = [k for k, v in mapping.items() if v == target]
        cond = c.isin(sources)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def normalize_category(df: DataFrame, col: str, mapping=None, default: str = DEFAULT_CATEGORY) -> DataFrame:
    return df.withColumn(col, category_of(col, mapping, default))


def trim_spaces(c) -> Column:
    """Strip U+0020 spaces (only those) from both ends."""
    return F.trim(_col(c), F.lit(" "))


def label_set(text) -> Column:
    """The different labels of a JSON label array, without spaces around them and without NULL."""
    return F.array_compact(F.array_distinct(F.transform(label_array(text), trim_spaces)))


def trim_labels(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    return df.withColumn(alias or col, trim_spaces(col))


def run_date_text(as_of: int) -> str:
    """The UTC day of ``as_of`` (epoch seconds) as ``yyyy-MM-dd 00:00:00``."""
    day = _dt.datetime.fromtimestamp(int(as_of), tz=_dt.timezone.utc).date()
    return f"{day.isoformat()} 00:00:00"


def stamp_run_date(df: DataFrame, as_of: int, col: str = "date") -> DataFrame:
    """Add the run day of ``as_of`` as a string column, folded to a literal."""
    return df.withColumn(col, F.lit(run_date_text(as_of)))


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_label_functions(spark: SparkSession) -> None:
    """Make the label parser, label formatter and category map callable by name in SQL.

    * ``parse_labels(text STRING) -> ARRAY<STRING>`` (strict JSON array, else NULL)
    * ``format_labels(labels ARRAY<STRING>) -> STRING`` (compact JSON text)
    * ``map_category(raw STRING) -> STRING`` (exact-match category fold)

    They are SQL functions, so the optimizer inlines them like any built-in expression.
    Call them in a projection; explode their result in a later step.
    """
    opts = ", ".join(f"{_sql_string(k)}, {_sql_string(v)}" for k, v in STRICT_JSON.items())
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION parse_labels(text STRING) RETURNS ARRAY<STRING> RETURN "
        f"CASE WHEN size(from_json(concat('[', text, ']'), 'array<string>', map({opts}))) = 1 "
        f"THEN from_json(concat('{{\"v\":', text, '}}'), 'struct<v: array<string>>', map({opts})).v END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION format_labels(labels ARRAY<STRING>) RETURNS STRING "
        "RETURN to_json(labels)"
    )
    branches = " ".join(
        f"WHEN raw IN ({', '.join(_sql_string(k) for k, v in CATEGORY_MAP.items() if v == target)}) "
        f"THEN {_sql_string(target)}"
        for target in dict.fromkeys(CATEGORY_MAP.values())
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION map_category(raw STRING) RETURNS STRING "
        f"RETURN CASE {branches} ELSE {_sql_string(DEFAULT_CATEGORY)} END"
    )


def register_scalar_functions(spark: SparkSession) -> None:
    """Make the label parser, formatter and category map callable by name in SQL."""
    register_label_functions(spark)
