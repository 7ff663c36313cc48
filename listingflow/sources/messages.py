"""Decoding consumed listing messages.

A message body must be one JSON object.  Field names are case-sensitive and
may be unquoted, numbers may be quoted, unknown names are ignored, and the
producer's ``milleage`` spelling stands in for ``mileage`` when that is
absent.  Every field is read as text first and typed afterwards, so that a
quoted number is still a number and a non-number is caught, not nulled.
"""

from pyspark.sql import Column, DataFrame, functions as F, types as T

from listingflow.functions import composite_row_key, decimal_text_ok, number_from_text
from listingflow.schema import (
    BAD_JSON, BAD_NUMBER, FIELD_TYPES, FLOAT_FIELDS, LISTING_FIELDS,
    MILEAGE_ALIAS, NULL_MODEL, NULL_STRING, NUMBER_FIELDS, REQUIRED_TEXT_FIELDS, TEXT_FIELDS,
)

# Closes the array that a body is parsed in; holds the body's length.
_END = "_end_of_body"

_BODY_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in LISTING_FIELDS]
    + [T.StructField(MILEAGE_ALIAS, T.StringType()),
       T.StructField(_END, T.StringType())])

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowUnquotedFieldNames": "true",
}


def _parsed_body(value: Column) -> Column:
    """The body's fields as text; null unless ``value`` is one JSON object and nothing else.

    The parser stops after the first whole value and passes over what follows.
    So the body is parsed as the first item of an array whose second item
    closes it: text after the object breaks the array or moves its end.
    """
    length = F.octet_length(value).cast("string")
    items = F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{_END}":"'), length, F.lit('"}]')),
                        T.ArrayType(_BODY_SCHEMA), _JSON_OPTIONS)
    whole = F.transform(F.array(items), lambda a: F.when((F.size(a) == 2) & (F.get(a, F.lit(1))[_END] == length), F.get(a, F.lit(0))))
    # as a generated row, the body is parsed once however many expressions use it
    return F.explode(whole)


def decode_messages(messages: DataFrame, keep=None) -> DataFrame:
    """Decode ``value`` into the nine typed fields, ``reason`` and ``rowkey``.

    Keeps the columns named in ``keep`` (default: every input column except
    ``value`` and ``key``), then adds ``reason`` (null when accepted) and the
    nine fields with null numbers set to zero, and ``rowkey``.  These ten are
    null for rejected records.  Duplicates are not removed here.
    """
    if keep is None:
        keep = [c for c in messages.columns if c not in ("value", "key")]
    df = messages.withColumn("_body", _parsed_body(F.col("value")))
    b = F.col("_body")
    text = {f: b[f] for f in LISTING_FIELDS}
    text["mileage"] = F.coalesce(b["mileage"], b[MILEAGE_ALIAS])

    bad_json = b.isNull()
    bad_number = F.lit(False)
    for f in NUMBER_FIELDS:
        bad_number = bad_number | ~decimal_text_ok(text[f])
    missing_text = F.lit(False)
    for f in REQUIRED_TEXT_FIELDS:
        missing_text = missing_text | text[f].isNull()
    reason = (F.when(bad_json, F.lit(BAD_JSON))
              .when(bad_number, F.lit(BAD_NUMBER))
              .when(text["model"].isNull(), F.lit(NULL_MODEL))
              .when(missing_text, F.lit(NULL_STRING)))
    df = df.withColumn("reason", reason)

    accepted = F.col("reason").isNull()
    typed = {}
    for f in LISTING_FIELDS:
        if f in NUMBER_FIELDS:
            dtype = "float" if f in FLOAT_FIELDS else "double"
            v = F.coalesce(number_from_text(text[f], dtype), F.lit(0).cast(FIELD_TYPES[f]))
        else:
            v = text[f]
        typed[f] = F.when(accepted, v)
    df = df.select(*[F.col(c) for c in keep], "reason",
                   *[typed[f].alias(f) for f in LISTING_FIELDS])
    return df.withColumn("rowkey", composite_row_key())


def unexpected_fields(messages: DataFrame) -> DataFrame:
    """The fields of each record that depart from the listing format: ``timestamp``, ``field`` and ``type``.

    A field departs if its name is unknown, or if its type is neither the
    expected one nor null.  Bodies that aren't one JSON object give no rows; of
    a name repeated in a body, the last counts.
    """
    objects = messages.withColumn("_body", _parsed_body(F.col("value"))).where(F.col("_body").isNotNull())
    entries = F.map_entries(F.from_json("value", T.MapType(T.StringType(), T.VariantType()), _JSON_OPTIONS))
    objects = objects.select("timestamp", F.explode(F.array(entries)).alias("entries"))
    last = F.filter("entries", lambda e, i: F.forall(F.slice("entries", i + 2, F.size("entries")), lambda later: later["key"] != e["key"]))
    found = objects.select("timestamp", F.inline(last).alias("field", "content")).withColumn("found", F.schema_of_variant("content"))
    kind = (F.when(F.col("found").isNull() | (F.col("found") == "VOID"), "null").when(F.col("found") == "STRING", "string")
            .when(F.col("found") == "BOOLEAN", "boolean").when(F.col("found").startswith("OBJECT"), "object")
            .when(F.col("found").startswith("ARRAY"), "array").otherwise("number"))
    expected = F.when(F.col("field").isin(TEXT_FIELDS), "string").when(F.col("field").isin([*NUMBER_FIELDS, MILEAGE_ALIAS]), "number")
    return (found.select("timestamp", "field", kind.alias("type"), expected.alias("expected"))
            .where("expected is null or type not in (expected, 'null')").drop("expected"))
