"""The client's wire record: reading raw JSON payloads and encoding events.

Payloads are parsed once into Spark's VARIANT type, which keeps each JSON
value's kind (string, integer, null, ...), so the declared field types are
enforced exactly instead of being coerced or inferred.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlytics.schemas import RECORD_FIELDS

_FIELDS_AS_VARIANT = "struct<" + ",".join(f"{f}:variant" for f in RECORD_FIELDS) + ">"
_INTEGER_TEXT = r"^-?[0-9]+\z"


def parsed_payload(payload: str | Column = "payload") -> Column:
    """The payload parsed into a VARIANT; null when it is not exactly one JSON value.

    The parser stops after the first value. What follows one breaks the payload
    as the only item of a list or as a value of an object. An object that
    repeats a key is not valid either.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    alone = (F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"p":'), payload, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_parse_json(payload))


def payload_object(payload: str | Column = "payload", parsed: Column | None = None) -> Column:
    """The payload's six record fields as VARIANT values; null unless it is one JSON object."""
    parsed = parsed if parsed is not None else parsed_payload(payload)
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT<"),
                  F.try_variant_get(parsed, "$", _FIELDS_AS_VARIANT))


def object_keys(parsed: Column) -> Column:
    """Top-level keys of a parsed JSON object (null for anything else)."""
    return F.map_keys(F.try_variant_get(parsed, "$", "map<string,variant>"))


def kind(v: Column) -> Column:
    """JSON kind of a VARIANT value: STRING, BIGINT, DOUBLE, DECIMAL(p,s), VOID (null), ..."""
    return F.schema_of_variant(v)


def _integer(v: Column) -> Column:
    return kind(v) == F.lit("BIGINT")


def _big_integer_text(payload: Column, name: str) -> Column:
    """Raw JSON text of a numeric field when it is an integer literal (any size).

    VARIANT normalises 1.0 to 1, so the literal's own text decides."""
    return F.when(F.get_json_object(payload, f"$.{name}").rlike(_INTEGER_TEXT),
                  F.get_json_object(payload, f"$.{name}"))


def field_values(obj: Column, payload: str | Column = "payload") -> list[Column]:
    """The six typed fields from ``payload_object``; a value of the wrong kind is null."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    def get(name: str) -> Column:
        return obj[name]

    type_ = F.when(kind(get("type")) == "STRING", F.variant_get(get("type"), "$", "string"))
    ts = F.when(_integer(get("timestamp")), F.variant_get(get("timestamp"), "$", "bigint"))
    cust = F.when(_integer(get("customer")), F.try_variant_get(get("customer"), "$", "int"))
    cart = F.when(_integer(get("cart")), F.variant_get(get("cart"), "$", "bigint"))
    product = (F.when(kind(get("product")) == "STRING", F.variant_get(get("product"), "$", "string"))
               .when(_integer(get("product")), F.variant_get(get("product"), "$", "string"))
               .when(kind(get("product")).startswith("DECIMAL"),
                     _big_integer_text(payload, "product")))
    plist = F.when(kind(get("productlist")) == "STRING",
                   F.variant_get(get("productlist"), "$", "string"))
    return [type_.alias("type"), ts.alias("timestamp"), cust.alias("customer"),
            cart.alias("cart"), product.alias("product"), plist.alias("productlist")]


def wrong_kind(name: str, v: Column, payload: Column) -> Column:
    """Whether a present, non-null field has a kind the record format does not allow."""
    k = kind(v)
    if name in ("type", "productlist"):
        ok = k == "STRING"
    elif name in ("timestamp", "cart"):
        ok = k == "BIGINT"
    elif name == "customer":
        ok = (k == "BIGINT") & F.try_variant_get(v, "$", "int").isNotNull()
    else:
        ok = ((k == "STRING") | (k == "BIGINT")
              | (k.startswith("DECIMAL") & _big_integer_text(payload, name).isNotNull()))
    return ~ok


def json_scalar(c: Column) -> Column:
    """A string column as a JSON string literal (escaped), or ``null``."""
    encoded = F.to_json(F.array(c))
    # to_json gives '["..."]' or '[null]'; keep what lies between the brackets.
    return F.substring(encoded, F.lit(2), F.length(encoded) - F.lit(2))


def event_json() -> Column:
    """The wire record of an event row: keys in fixed order, no white space.

    ``product`` is written as a JSON number when its text is a plain base-10
    integer (no leading zero), else as a string; null fields as ``null``.
    """
    def num(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    product = F.when(F.col("product").rlike(r"^-?(0|[1-9][0-9]*)\z"), F.col("product")) \
        .otherwise(json_scalar(F.col("product")))
    return F.concat(
        F.lit('{"type":'), json_scalar(F.col("type")),
        F.lit(',"timestamp":'), num("timestamp"),
        F.lit(',"customer":'), num("customer"),
        F.lit(',"cart":'), num("cart"),
        F.lit(',"product":'), product,
        F.lit(',"productlist":'), json_scalar(F.col("productlist")),
        F.lit("}"))


# DuckDB statement of the wire encoding, used to test ``event_json``.
EVENTS_TO_JSON_SQL = """
SELECT seq, arrival_ts,
       '{"type":' || coalesce(CAST(to_json(type) AS VARCHAR), 'null')
       || ',"timestamp":' || coalesce(CAST("timestamp" AS VARCHAR), 'null')
       || ',"customer":' || coalesce(CAST(customer AS VARCHAR), 'null')
       || ',"cart":' || coalesce(CAST(cart AS VARCHAR), 'null')
       || ',"product":' || CASE WHEN regexp_full_match(product, '-?(0|[1-9][0-9]*)') THEN product
                                ELSE coalesce(CAST(to_json(product) AS VARCHAR), 'null') END
       || ',"productlist":' || coalesce(CAST(to_json(productlist) AS VARCHAR), 'null')
       || '}' AS value
FROM cart_events
"""
