"""Raw stream payloads: parsing into event records and listing format problems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlytics.functions.wire import (
    field_values, object_keys, parsed_payload, payload_object, wrong_kind,
)
from cartlytics.schemas import RECORD_FIELDS


def parse_stream_payloads(records: DataFrame) -> DataFrame:
    """Each stream record as an event with the declared six-field schema.

    A payload that is not one complete JSON object gives six nulls and
    ``valid`` false; a field of the wrong kind, missing or JSON null is null.
    """
    obj = payload_object("payload")
    return (records.withColumn("_obj", obj)
            .select("record_id", "received_at", *field_values(F.col("_obj"), F.col("payload")),
                    F.col("_obj").isNotNull().alias("valid")))


def stream_payload_issues(records: DataFrame) -> DataFrame:
    """One row per (record, issue, field) for payloads that depart from the format."""
    payload = F.col("payload")
    obj = F.col("_obj")
    keys = F.col("_keys")
    blank = payload.rlike(r"^\s*\z")
    per_field = []
    for name in RECORD_FIELDS:
        v = obj[name]
        present = F.array_contains(keys, F.lit(name))
        issue = (F.when(~present, F.lit("missing_key"))
                 .when(F.is_variant_null(v), F.lit("null_value"))
                 .when(wrong_kind(name, v, payload), F.lit("wrong_kind")))
        per_field.append(F.struct(issue.alias("issue"), F.lit(name).alias("field")))
    extras = F.transform(F.filter(keys, lambda k: ~k.isin(*RECORD_FIELDS)),
                         lambda k: F.struct(F.lit("extra_key").alias("issue"), k.alias("field")))
    object_issues = F.concat(F.filter(F.array(*per_field), lambda s: s["issue"].isNotNull()), extras)
    whole = F.struct(F.lit(None).cast("string").alias("issue"), F.lit(None).cast("string").alias("field"))
    issues = (F.when(blank, F.array(whole.withField("issue", F.lit("empty"))))
              .when(obj.isNull(), F.array(whole.withField("issue", F.lit("not_object"))))
              .otherwise(object_issues))
    return (records.withColumn("_parsed", parsed_payload("payload"))
            .withColumn("_obj", payload_object(parsed=F.col("_parsed")))
            .withColumn("_keys", object_keys(F.col("_parsed")))
            .select("record_id", "received_at", F.explode(issues).alias("i"))
            .select("record_id", "received_at", F.col("i.issue").alias("issue"),
                    F.col("i.field").alias("field")))


# DuckDB statement of payload parsing, used to test ``parse_stream_payloads``.
PARSE_STREAM_PAYLOADS_SQL = """
WITH r AS (
  SELECT record_id, received_at, j, coalesce(json_type(j) = 'OBJECT', false) AS valid
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM stream_records))
SELECT record_id, received_at,
       CASE WHEN valid AND json_type(j, '$.type') = 'VARCHAR'
            THEN json_extract_string(j, '$.type') END AS type,
       CASE WHEN valid AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS "timestamp",
       CASE WHEN valid AND json_type(j, '$.customer') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.customer') AS INTEGER) END AS customer,
       CASE WHEN valid AND json_type(j, '$.cart') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.cart') AS BIGINT) END AS cart,
       CASE WHEN valid AND json_type(j, '$.product') = 'VARCHAR'
            THEN json_extract_string(j, '$.product')
            WHEN valid AND json_type(j, '$.product') IN ('BIGINT', 'UBIGINT', 'HUGEINT')
            THEN CAST(json_extract(j, '$.product') AS VARCHAR) END AS product,
       CASE WHEN valid AND json_type(j, '$.productlist') = 'VARCHAR'
            THEN json_extract_string(j, '$.productlist') END AS productlist,
       valid
FROM r
"""


def _kind_checks_sql() -> dict[str, str]:
    """DuckDB conditions for a present, non-null field of the wrong kind."""
    integer = "json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT')"
    return {
        "type": "json_type(j, '$.type') <> 'VARCHAR'",
        "productlist": "json_type(j, '$.productlist') <> 'VARCHAR'",
        "timestamp": f"NOT ({integer.format(f='timestamp')} "
                     "AND TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) IS NOT NULL)",
        "cart": f"NOT ({integer.format(f='cart')} "
                "AND TRY_CAST(json_extract(j, '$.cart') AS BIGINT) IS NOT NULL)",
        "customer": f"NOT ({integer.format(f='customer')} "
                    "AND TRY_CAST(json_extract(j, '$.customer') AS INTEGER) IS NOT NULL)",
        "product": "json_type(j, '$.product') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT')",
    }


def _payload_issues_sql() -> str:
    fields = ["type", "timestamp", "customer", "cart", "product", "productlist"]
    checks = _kind_checks_sql()
    per_field = "\n  UNION ALL ".join(
        f"SELECT record_id, received_at, CASE WHEN NOT list_contains(json_keys(j), '{f}') THEN 'missing_key' "
        f"WHEN json_type(j, '$.{f}') = 'NULL' THEN 'null_value' "
        f"WHEN {checks[f]} THEN 'wrong_kind' END AS issue, '{f}' AS field FROM o"
        for f in fields)
    known = ", ".join(f"'{f}'" for f in fields)
    return f"""
WITH r AS (
  SELECT record_id, received_at, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
  FROM stream_records),
o AS (SELECT * FROM r WHERE j IS NOT NULL),
issues AS (
  SELECT record_id, received_at, 'empty' AS issue, NULL AS field FROM r
  WHERE regexp_full_match(payload, '\\s*')
  UNION ALL
  SELECT record_id, received_at, 'not_object', NULL FROM r
  WHERE j IS NULL AND NOT regexp_full_match(payload, '\\s*')
  UNION ALL
  {per_field}
  UNION ALL
  SELECT record_id, received_at, 'extra_key', k
  FROM (SELECT record_id, received_at, unnest(json_keys(j)) AS k FROM o) WHERE k NOT IN ({known}))
SELECT record_id, received_at, issue, field FROM issues WHERE issue IS NOT NULL
"""


STREAM_PAYLOAD_ISSUES_SQL = _payload_issues_sql()

# The archived form of the stream: parsed fields, seq and arrival from the
# record, its arrival hour and whether the payload was one JSON object.
ARCHIVED_STREAM_SQL = """
WITH p AS (""" + PARSE_STREAM_PAYLOADS_SQL + """)
SELECT type, "timestamp", customer, cart, product, productlist, record_id AS seq,
       received_at AS arrival_ts, strftime(received_at AT TIME ZONE 'UTC', '%Y/%m/%d/%H') AS hour, valid
FROM p
"""
