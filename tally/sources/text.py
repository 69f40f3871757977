"""Delimited text lines to typed rows.

These read lines that are already in a DataFrame column (``line``), for
instance from ``spark.read.text`` over a folder, so a split text file is
parsed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.text import drop_final_cr, is_digits, is_signed_digits, split_trailing_dropped

DATE_FIELDS = ["time_day", "year", "month", "day", "week", "quarter"]
DATE_INT_FIELDS = ["time_day", "year", "week", "quarter"]


def read_text_lines(spark, path: str) -> DataFrame:
    """Lines of a text folder as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def typed_fields(lines: DataFrame, names: list[str], int_fields: list[str],
                 int_signs: str = "-") -> DataFrame:
    """Split each line (final CR removed) at commas, trailing empty fields
    dropped, and fill ``names`` by position.

    Integer fields are null unless they are an optional sign from
    ``int_signs`` and ASCII digits within 32 bits; other fields are kept as
    written. Adds ``n_fields`` and ``ok`` (exactly ``len(names)`` fields and
    every integer present).
    """
    fields = split_trailing_dropped(drop_final_cr(F.col("line")), ",")
    base = lines.select("line", fields.alias("_f"))
    cols = []
    for i, name in enumerate(names):
        v = F.get(F.col("_f"), i)
        if name in int_fields:
            ok = is_signed_digits(v, int_signs) if int_signs else is_digits(v)
            v = F.when(ok, v.try_cast("int"))
        cols.append(v.alias(name))
    out = base.select("line", *cols, F.size("_f").alias("n_fields"))
    ok = F.col("n_fields") == len(names)
    for name in int_fields:
        ok = ok & F.col(name).isNotNull()
    return out.withColumn("ok", ok)


def fail_on_first(df: DataFrame, ok: Column, message: Column) -> DataFrame:
    """Fail the job on the first row where ``ok`` is false.

    ``raise_error`` runs inside the scan's tasks, so strict reading adds no
    extra pass over the data.
    """
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))


def string_fields(lines: DataFrame, names: list[str]) -> DataFrame:
    """Fields of each line (final CR removed, split at commas, trailing
    empty fields dropped) as strings named by ``names``; missing fields are
    null and extra fields ignored."""
    fields = split_trailing_dropped(drop_final_cr(F.col("line")), ",")
    base = lines.select(fields.alias("_f"))
    return base.select(*[F.get(F.col("_f"), i).alias(n) for i, n in enumerate(names)])


#: A comma and the field after it: text in double quotes up to the next comma
#: or the end, else anything without a comma.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'


def _unquote(v: Column) -> Column:
    """A field wrapped in double quotes loses them, and doubled quotes
    inside become one; an empty field becomes null."""
    inner = F.regexp_replace(F.regexp_extract(v, '^"(.*)"\\z', 1), '""', '"')
    return F.when(v == "", F.lit(None).cast("string")).when(v.rlike('^".*"\\z'), inner).otherwise(v)


def csv_fields(lines: DataFrame, names: list[str], int_fields: list[str]) -> DataFrame:
    """Headerless CSV lines with a declared schema, separator ','.

    A final CR is removed and blank lines are skipped. A line is good with
    exactly ``len(names)`` fields, or one more whose last is empty; an empty
    field is null; integer fields must be ASCII digits with an optional
    sign and fit in 32 bits. Adds ``reason`` (null when good). Quoted
    fields are unwrapped and may hold separators.
    """
    clean = lines.select("line", drop_final_cr(F.col("line")).alias("_l")).where(F.trim(F.col("_l")) != "")
    f = F.regexp_extract_all(F.concat(F.lit(","), F.col("_l")), F.lit(CSV_FIELD), 1)
    base = clean.select("line", f.alias("_f"), F.size(f).alias("_n"))
    n = len(names)
    width_ok = (F.col("_n") == n) | ((F.col("_n") == n + 1) & (F.get(F.col("_f"), n) == ""))
    cols, bad_int = [], F.lit(False)
    for i, name in enumerate(names):
        v = _unquote(F.get(F.col("_f"), i))
        if name in int_fields:
            typed = F.when(is_signed_digits(v, "+-"), v.try_cast("int"))
            bad_int = bad_int | (v.isNotNull() & typed.isNull())
            v = typed
        cols.append(v.alias(name))
    reason = (F.when(~width_ok, F.lit("wrong number of fields"))
              .when(bad_int, F.lit("integer field is not a number")))
    return base.select("line", *cols, reason.alias("reason"))
