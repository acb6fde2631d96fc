"""DuckDB SQL that states what the request jobs return."""

from __future__ import annotations

from trigram_lm.plans.reference_sql import MODEL_OF_CORPUS_CTE

# Usable requests: one per request_id, context split into exactly two words.
USABLE_REQUESTS_CTE = """
req AS (SELECT DISTINCT request_id, context, k FROM context_requests),
norm AS (
  SELECT request_id, coalesce(k, 5) AS k,
         regexp_split_to_array(regexp_replace(context, '^\\s+|\\s+$', '', 'g'), '\\s+') AS ws
  FROM req WHERE context IS NOT NULL),
usable AS (SELECT request_id, ws[1] AS w1, ws[2] AS w2, k FROM norm WHERE len(ws) = 2 AND ws[1] <> '' AND ws[2] <> '')"""

ANSWERED_REQUESTS_SQL = f"""WITH {MODEL_OF_CORPUS_CTE},{USABLE_REQUESTS_CTE},
ranked AS (
  SELECT w1, w2, w3, probability,
         row_number() OVER (PARTITION BY w1, w2 ORDER BY probability DESC, w3) AS rank FROM model)
SELECT u.request_id, CAST(r.rank AS BIGINT) AS rank, r.w3, r.probability
FROM usable u JOIN ranked r ON r.w1 = u.w1 AND r.w2 = u.w2 WHERE r.rank <= u.k"""

HOT_CONTEXTS_SQL = f"""WITH {USABLE_REQUESTS_CTE},
per AS (SELECT w1 || ' ' || w2 AS context, CAST(count(DISTINCT request_id) AS BIGINT) AS requests FROM usable GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, context) AS BIGINT) AS rank, context, requests
FROM per ORDER BY requests DESC, context LIMIT 20"""

GREEDY_CHAINS_SQL = f"""WITH RECURSIVE {MODEL_OF_CORPUS_CTE},{USABLE_REQUESTS_CTE},
best AS (
  SELECT w1, w2, w3 FROM (
    SELECT w1, w2, w3, row_number() OVER (PARTITION BY w1, w2 ORDER BY probability DESC, w3) AS rn FROM model)
  WHERE rn = 1),
chain AS (
  SELECT DISTINCT w1 || ' ' || w2 AS context, w1 AS a, w2 AS b, 0 AS step FROM usable
  UNION ALL
  SELECT c.context, c.b, t.w3, c.step + 1 FROM chain c JOIN best t ON t.w1 = c.a AND t.w2 = c.b WHERE c.step < 10)
SELECT context, CAST(step AS BIGINT) AS step, b AS word FROM chain WHERE step >= 1"""

REQUEST_COVERAGE_BY_DAY_SQL = f"""WITH {MODEL_OF_CORPUS_CTE},
req AS (SELECT DISTINCT request_id, requested_at, context FROM context_requests),
norm AS (
  SELECT request_id, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day,
         regexp_split_to_array(regexp_replace(context, '^\\s+|\\s+$', '', 'g'), '\\s+') AS ws
  FROM req),
tagged AS (
  SELECT day, coalesce(len(ws) = 2 AND ws[1] <> '' AND ws[2] <> '', false) AS usable, ws FROM norm),
contexts AS (SELECT DISTINCT w1, w2 FROM model)
SELECT t.day, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE usable) AS BIGINT) AS usable,
       CAST(count(*) FILTER (WHERE usable AND c.w1 IS NOT NULL) AS BIGINT) AS known
FROM tagged t LEFT JOIN contexts c ON t.usable AND c.w1 = t.ws[1] AND c.w2 = t.ws[2]
GROUP BY t.day"""

# Only the words that follow a phrase's two before it are tried, so this suits small data.
SUGGESTED_PHRASES_SQL = f"""WITH {MODEL_OF_CORPUS_CTE},{USABLE_REQUESTS_CTE},
asked AS (SELECT DISTINCT w1, w2 FROM usable),
phrases AS (
  SELECT a.w1 || ' ' || a.w2 AS context, x.w3 AS x, y.w3 AS y, z.w3 AS z, x.probability * (y.probability * z.probability) AS probability
  FROM asked a JOIN model x ON x.w1 = a.w1 AND x.w2 = a.w2
  JOIN model y ON y.w1 = x.w2 AND y.w2 = x.w3 JOIN model z ON z.w1 = y.w2 AND z.w2 = y.w3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY context ORDER BY CAST(printf('%.8e', probability) AS DOUBLE) DESC, x, y, z) AS rank FROM phrases)
SELECT context, CAST(rank AS BIGINT) AS rank, x || ' ' || y || ' ' || z AS phrase, probability FROM ranked WHERE rank <= 5"""
