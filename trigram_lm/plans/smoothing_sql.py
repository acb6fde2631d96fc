"""DuckDB SQL that states what the jobs for other models return."""

from __future__ import annotations

from trigram_lm.plans.reference_sql import CORPUS_COUNTS_CTE, MODEL_OF_CORPUS_CTE

KNESER_NEY_CTE = f"""{CORPUS_COUNTS_CTE},
seen AS (SELECT * FROM trigrams WHERE n3 > 0),
starts AS (SELECT w1 AS a, w2 AS b, sum(n3) AS c2, count(*) AS t FROM seen GROUP BY 1, 2),
ends AS (SELECT w2 AS a, w3 AS b, count(*) AS m FROM seen GROUP BY 1, 2),
d AS (
  SELECT (SELECT coalesce(count(*) FILTER (n3 = 1) / nullif(count(*) FILTER (n3 = 1) + 2 * count(*) FILTER (n3 = 2), 0), 0) FROM seen) AS d3,
         (SELECT coalesce(count(*) FILTER (m = 1) / nullif(count(*) FILTER (m = 1) + 2 * count(*) FILTER (m = 2), 0), 0) FROM ends) AS d2),
vocabulary AS (SELECT w1 AS w FROM seen UNION SELECT w2 FROM seen UNION SELECT w3 FROM seen),
firsts AS (SELECT a, sum(m) AS total, count(*) AS t FROM ends GROUP BY a),
words AS (
  SELECT w, (SELECT count(*) FROM ends WHERE b = w) / (SELECT count(*) FROM ends) AS p,
         coalesce((SELECT d2 FROM d) * f.t / f.total, 1) AS backoff, f.total
  FROM vocabulary LEFT JOIN firsts f ON f.a = w),
pairs AS (
  SELECT a, b, coalesce(greatest(coalesce(e.m, 0) - (SELECT d2 FROM d), 0) / x.total, 0) + x.backoff * y.p AS p,
         coalesce((SELECT d3 FROM d) * s.t / s.c2, 1) AS backoff, s.c2
  FROM starts s FULL JOIN ends e USING (a, b) JOIN words x ON x.w = a JOIN words y ON y.w = b),
model AS (
  SELECT w1, w2, w3, greatest(n3 - (SELECT d3 FROM d), 0) / c.c2 + c.backoff * l.p AS probability
  FROM seen JOIN pairs c ON c.a = w1 AND c.b = w2 JOIN pairs l ON l.a = w2 AND l.b = w3)"""

KNESER_NEY_MODEL_SQL = f"WITH {KNESER_NEY_CTE} SELECT w1, w2, w3, probability FROM model"

ARPA_ENTRIES_SQL = f"""WITH {KNESER_NEY_CTE}
SELECT 1 AS ngram_order, w AS words, CAST(p AS DOUBLE) AS probability, CAST(backoff AS DOUBLE) AS backoff FROM words
UNION ALL SELECT 1, unnest(['<s>', '</s>', '<unk>']), 0, 1
UNION ALL SELECT 2, a || ' ' || b, p, backoff FROM pairs
UNION ALL SELECT 3, w1 || ' ' || w2 || ' ' || w3, probability, NULL FROM model"""

PRUNED_MODEL_SQL = f"""WITH {MODEL_OF_CORPUS_CTE},
fallbacks AS (
  SELECT *, 0.5 * k2 * coalesce(n2 / nullif(c1, 0), 0) + 0.5 * (1 - k2) * coalesce(n1 / nullif(c0, 0), 0) AS fallback FROM model),
costs AS (
  SELECT *, CASE WHEN n3 = 0 THEN 0 WHEN fallback = 0 THEN CAST('inf' AS DOUBLE) ELSE n3 * ln(probability / fallback) END AS cost
  FROM fallbacks)
SELECT w1, w2, w3, probability FROM costs
QUALIFY row_number() OVER (ORDER BY cost DESC, w1, w2, w3) <= (SELECT ceil(count(*) / 2) FROM costs)"""
