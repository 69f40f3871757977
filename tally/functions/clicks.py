"""Click message parsing and encoding.

A click message is a JSON object with ``uid`` (user ID, case-sensitive),
``event_time`` (epoch milliseconds, as a string of digits or a number),
``os_type`` and ``click_count``. Messages arrive dirty: numbers as strings,
fractions, junk, missing fields, cut-off JSON. The JSON is parsed once into
a variant so each field's JSON type can be checked, all in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


#: Follows a message when it is parsed; no message holds it.
_MESSAGE_END = "end-of-message-5b1f0c2e97d4"


def parsed_message(value: Column) -> Column:
    """The message as a variant; null when it is not valid JSON as a whole.

    The parser stops after the first value, so text behind it would go
    unnoticed. Parsed as the first element of an array, the message is only
    valid if the element behind it is the one added here.
    """
    both = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_MESSAGE_END}"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == _MESSAGE_END, F.try_variant_get(both, "$[0]", "variant"))


def json_type(v: Column, name: str) -> Column:
    """JSON type name of field ``name`` of variant ``v`` ('STRING',
    'BIGINT', 'DECIMAL(2,1)', 'DOUBLE', 'VOID' for null, null if absent)."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _is_number(t: Column) -> Column:
    return t.isin(_INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def click_types(v: Column) -> list[Column]:
    """JSON types of the message fields of the variant ``v``."""
    return [json_type(v, "uid").alias("_uid_t"), json_type(v, "click_count").alias("_cc_t"),
            json_type(v, "event_time").alias("_et_t"), json_type(v, "os_type").alias("_os_t"),
            v.isNull().alias("_not_json")]


def click_parts(v: Column) -> list[Column]:
    """Field values of the variant ``v``, each read only when its JSON type
    (from :func:`click_types`, selected in an earlier projection) fits, so
    no typed read fails and no cast is attempted on junk."""
    uid_t, cc_t, et_t, os_t = F.col("_uid_t"), F.col("_cc_t"), F.col("_et_t"), F.col("_os_t")
    return [
        uid_t, F.when(uid_t == "STRING", F.try_variant_get(v, "$.uid", "string")).alias("_uid"),
        cc_t,
        F.when(cc_t.isin("DOUBLE", "FLOAT"), F.try_variant_get(v, "$.click_count", "double")).alias("_cc_num"),
        F.when(cc_t.isin(_INTEGER_TYPES), F.try_variant_get(v, "$.click_count", "bigint"))
        .when(cc_t.startswith("DECIMAL"),
              F.floor(F.try_variant_get(v, "$.click_count", "decimal(38,18)")).try_cast("bigint")).alias("_cc_int"),
        F.when(cc_t == "STRING", F.try_variant_get(v, "$.click_count", "string")).alias("_cc_text"),
        et_t,
        F.when(et_t == "STRING", F.try_variant_get(v, "$.event_time", "string")).alias("_et_text"),
        F.when(et_t.isin(_INTEGER_TYPES), F.try_variant_get(v, "$.event_time", "bigint")).alias("_et_int"),
        os_t, F.when(os_t == "STRING", F.try_variant_get(v, "$.os_type", "string")).alias("_os"),
        F.col("_not_json"),
    ]


def click_count_of_parts() -> Column:
    """The count from the pieces of :func:`click_parts` (null if invalid):
    a non-negative JSON number's integer part, or the integer part of a
    string of ASCII digits with an optional '.digits' part."""
    t, num, text = F.col("_cc_t"), F.col("_cc_num"), F.col("_cc_text")
    count = (F.when(t.isin(_INTEGER_TYPES) | t.startswith("DECIMAL"), F.col("_cc_int"))
             .when(_is_number(t) & (num >= 0), F.floor(num).try_cast("bigint"))
             .when((t == "STRING") & text.rlike("^[0-9]+(\\.[0-9]+)?\\z"),
                   F.substring_index(text, ".", 1).try_cast("bigint")))
    return F.when(count >= 0, count)


def click_fields() -> list[Column]:
    """Columns uid, event_time, os_type, click_count and reason from the
    pieces of :func:`click_parts` (with ``_count`` = :func:`click_count_of_parts`
    already selected).

    Valid when the message is a JSON object whose uid is a non-empty JSON
    string and whose click_count is a non-negative JSON number, or a string
    of ASCII digits with an optional '.digits' part; click_count is then the
    integer part. event_time is taken from a string of digits or a JSON
    integer, otherwise null. os_type is kept only when it is a JSON string.
    ``reason`` is null for a valid message.
    """
    uid_t, uid, count = F.col("_uid_t"), F.col("_uid"), F.col("_count")
    et_t, et_text = F.col("_et_t"), F.col("_et_text")
    event_time = (F.when(et_t.isin(_INTEGER_TYPES), F.col("_et_int"))
                  .when((et_t == "STRING") & et_text.rlike("^[0-9]+\\z"), et_text.try_cast("bigint")))
    os_type = F.when(F.col("_os_t") == "STRING", F.col("_os"))
    reason = (F.when(F.col("_not_json"), F.lit("not JSON"))
              .when(uid_t.isNull() | (uid_t != "STRING"), F.lit("uid is not a string"))
              .when(uid == "", F.lit("uid is empty"))
              .when(count.isNull(), F.lit("click_count is not a count")))
    return [F.when(reason.isNull(), uid).alias("uid"), event_time.alias("event_time"),
            os_type.alias("os_type"), F.when(reason.isNull(), count).alias("click_count"),
            reason.alias("reason")]


def encode_click(uid: Column, event_time: Column, os_type: Column, click_count: Column) -> Column:
    """A four-field JSON message: uid, event_time as a string of digits,
    os_type and click_count as an integer; null fields are left out."""
    return F.to_json(F.struct(uid.alias("uid"), event_time.cast("string").alias("event_time"),
                              os_type.alias("os_type"), click_count.cast("bigint").alias("click_count")))
