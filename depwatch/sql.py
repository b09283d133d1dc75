"""SQL building blocks (DuckDB dialect) over the stored tables.

Jobs that can be stated in plain SQL carry an equivalent query next to their
code; the tests run it with DuckDB over the same Parquet tables and compare.
These common table expressions restate the message rules in SQL.
"""

# Known text fields of a status reply; each must be a JSON string or absent/null.
_TEXT_FIELDS = ("status", "address", "error", "withdraw", "incomingType", "outgoingType",
                "transaction", "transactionURL")

_TEXT_CHECKS = "\n    AND ".join(
    f"coalesce(json_type(j, '$.{f}'), 'NULL') IN ('NULL', 'VARCHAR')" for f in _TEXT_FIELDS)

# Every known field of object ``j`` has an allowed JSON type.
TYPES_OK = f"""(coalesce(json_type(j, '$.incomingCoin'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(json_type(j, '$.outgoingCoin'), 'NULL') IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND {_TEXT_CHECKS})"""

# The six ASCII whitespace characters.
WHITESPACE = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

# Messages with their first unreadable reason (null when readable).
REASONS_CTE_TAIL = f""",
reasons AS (
  SELECT *, CASE WHEN value_text IS NULL THEN 'null_value'
                 WHEN trim(value_text, {WHITESPACE}) = '' THEN 'empty'
                 WHEN v IS NULL THEN 'not_json'
                 WHEN j IS NULL THEN 'not_object'
                 WHEN NOT {TYPES_OK} THEN 'bad_type' END AS reason
  FROM obj
)"""

# Raw messages, one row per position, with key and value as text and ``j`` the value when it is a JSON object.
MESSAGES_CTE = """
msg AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM raw_messages
),
txt AS (
  SELECT topic, "partition", "offset", "timestamp",
         try(decode("key")) AS key_text, try(decode("value")) AS value_text
  FROM msg
),
valid AS (
  SELECT *, CASE WHEN json_valid(value_text) THEN value_text END AS v FROM txt
),
obj AS (
  SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM valid
)"""

# The same for every stored row, copies of a position included.
ALL_ROWS_CTE = MESSAGES_CTE.replace("SELECT DISTINCT topic", "SELECT topic", 1)

# Counting rows: readable replies with status exactly "complete", typed fields extracted.
COUNTING_CTE = MESSAGES_CTE + f""",
readable AS (
  SELECT * FROM obj WHERE j IS NOT NULL AND {TYPES_OK}
),
counting AS (
  SELECT topic, "partition", "offset", "timestamp", key_text,
         json_extract_string(j, '$.status') AS status,
         json_extract_string(j, '$.address') AS address,
         json_extract_string(j, '$.withdraw') AS withdraw,
         CASE WHEN json_type(j, '$.incomingCoin') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(j, '$.incomingCoin') AS DOUBLE) END AS incoming_coin,
         json_extract_string(j, '$.incomingType') AS incoming_type,
         CASE WHEN json_type(j, '$.outgoingCoin') = 'VARCHAR' THEN json_extract_string(j, '$.outgoingCoin')
              WHEN json_type(j, '$.outgoingCoin') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(j, '$.outgoingCoin') AS VARCHAR) END AS outgoing_coin,
         json_extract_string(j, '$.outgoingType') AS outgoing_type,
         json_extract_string(j, '$.transaction') AS "transaction",
         json_extract_string(j, '$.transactionURL') AS transaction_url,
         to_timestamp(floor(epoch_us("timestamp") / 600000000) * 600) AS batch_start,
         DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER) AS day
  FROM readable
  WHERE json_type(j, '$.status') = 'VARCHAR' AND json_extract_string(j, '$.status') = 'complete'
)"""


def detection_sql(expiry: str = "none", resume: bool = False, output: str = "emitted",
                  timeout_minutes: int = 60) -> str:
    """The detector as a recursive query: one step per batch of each address.

    Null ids travel as the text ``chr(0)`` inside lists because list lookups
    do not match nulls.  ``output`` is ``"emitted"`` (one row per emitted
    id with the earliest row's fields), ``"state"`` (final state per address)
    or ``"merged"`` (the saved state table after the run).
    """
    if expiry == "none":
        deadline = "CAST(NULL AS TIMESTAMPTZ)"
    elif expiry == "idle":
        deadline = f"batch_start + INTERVAL {timeout_minutes} MINUTE"
    else:
        deadline = f"CASE WHEN len(f) > 0 THEN batch_start + INTERVAL {timeout_minutes} MINUTE END"
    if resume:
        seed = """
  SELECT s.address, 0, CAST(NULL AS TIMESTAMPTZ),
         coalesce(list_distinct(list_transform(i.latest_ids, lambda x: coalesce(x, chr(0)))), []::VARCHAR[]),
         i.expires_at, []::VARCHAR[]
  FROM (SELECT DISTINCT address FROM b) s
  LEFT JOIN saved_state i ON i.address IS NOT DISTINCT FROM s.address"""
    else:
        seed = """
  SELECT DISTINCT address, 0, CAST(NULL AS TIMESTAMPTZ), []::VARCHAR[], CAST(NULL AS TIMESTAMPTZ), []::VARCHAR[]
  FROM b"""
    body = "WITH RECURSIVE " + COUNTING_CTE + f""",
first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY address, batch_start, "transaction"
                                 ORDER BY "timestamp", "partition", "offset") AS rn
    FROM counting) WHERE rn = 1
),
b AS (
  SELECT address, batch_start, list(coalesce("transaction", chr(0))) AS ids,
         row_number() OVER (PARTITION BY address ORDER BY batch_start) AS n
  FROM first GROUP BY address, batch_start
),
r(address, n, batch_start, state, deadline, fresh) AS ({seed}
  UNION ALL
  SELECT address, n, batch_start, CASE WHEN len(f) > 0 THEN f ELSE known END, {deadline}, f
  FROM (
    SELECT *, [x FOR x IN ids IF NOT list_contains(known, x)] AS f
    FROM (
      SELECT b.address, b.n, b.batch_start, b.ids,
             CASE WHEN r.deadline IS NOT NULL AND b.batch_start >= r.deadline THEN []::VARCHAR[]
                  ELSE r.state END AS known
      FROM r JOIN b ON b.address IS NOT DISTINCT FROM r.address AND b.n = r.n + 1
    )
  )
),
emitted AS (
  SELECT address, batch_start, NULLIF(tx, chr(0)) AS "transaction"
  FROM (SELECT address, batch_start, unnest(fresh) AS tx FROM r WHERE n > 0)
)"""
    if output == "emitted":
        return body + """
SELECT e.address, e.batch_start, e."transaction", f.incoming_coin, f.incoming_type, f.outgoing_coin, f.withdraw,
       f.outgoing_type
FROM emitted e JOIN first f
  ON f.address IS NOT DISTINCT FROM e.address AND f.batch_start = e.batch_start
 AND f."transaction" IS NOT DISTINCT FROM e."transaction"
"""
    final = body + """,
final AS (
  SELECT address,
         arg_max(state, n) AS state,
         max(batch_start) FILTER (WHERE n > 0 AND len(fresh) > 0) AS last_emit,
         count(*) FILTER (WHERE n > 0 AND len(fresh) > 0) AS emissions,
         max(batch_start) AS last_batch
  FROM r GROUP BY address
)"""
    ids = "list_sort(list_transform(state, lambda x: NULLIF(x, chr(0))), 'ASC', 'NULLS FIRST')"
    if output == "state":
        return final + f"""
SELECT address, {ids} AS latest_ids, last_emit, emissions FROM final WHERE emissions > 0
"""
    return final + f"""
SELECT address,
       CASE WHEN emissions > 0 THEN {ids} ELSE s.latest_ids END AS latest_ids,
       last_batch + INTERVAL {timeout_minutes} MINUTE AS expires_at,
       TIMESTAMPTZ '2026-03-09 00:00:00+00' AS saved_at
FROM final LEFT JOIN saved_state s USING (address)
UNION ALL
SELECT s.address, s.latest_ids, s.expires_at, s.saved_at
FROM saved_state s WHERE NOT EXISTS (SELECT 1 FROM final WHERE final.address IS NOT DISTINCT FROM s.address)
"""
