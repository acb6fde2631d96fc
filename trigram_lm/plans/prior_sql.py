"""DuckDB SQL that states what the prior-model jobs return."""

from __future__ import annotations

from trigram_lm.plans.reference_sql import MODEL_OF_CORPUS_CTE

# Lines of the earlier export split at the first tab into three words and a score.
PARSED_PRIOR_CTE = """
prior_tab AS (SELECT file, line_no, line, instr(line, chr(9)) AS tab FROM prior_model_lines),
prior_split AS (
  SELECT file, line_no,
         CASE WHEN tab > 0 THEN string_split(line[1:tab - 1], ' ') END AS ws,
         CASE WHEN tab > 0 THEN TRY_CAST(line[tab + 1:] AS DOUBLE) END AS pr
  FROM prior_tab),
prior_ok AS (
  SELECT *, coalesce(len(ws) = 3 AND ws[1] <> '' AND ws[2] <> '' AND ws[3] <> '' AND pr IS NOT NULL, false) AS ok
  FROM prior_split),
prior AS (
  SELECT file, line_no, CASE WHEN ok THEN ws[1] END AS w1, CASE WHEN ok THEN ws[2] END AS w2,
         CASE WHEN ok THEN ws[3] END AS w3, CASE WHEN ok THEN pr END AS probability
  FROM prior_ok)"""

PARSED_PRIOR_MODEL_SQL = f"WITH {PARSED_PRIOR_CTE}\nSELECT file, line_no, w1, w2, w3, probability FROM prior"

PRIOR_COMPARISON_SQL = f"""WITH {MODEL_OF_CORPUS_CTE},{PARSED_PRIOR_CTE},
old AS (
  SELECT w1, w2, w3, max(probability) FILTER (WHERE NOT isnan(probability)) AS best,
         count(*) FILTER (WHERE isnan(probability)) AS nans
  FROM prior WHERE w1 IS NOT NULL GROUP BY w1, w2, w3),
old2 AS (SELECT w1, w2, w3, coalesce(best, CASE WHEN nans > 0 THEN 'NaN'::DOUBLE END) AS old_probability FROM old)
SELECT coalesce(n.w1, o.w1) AS w1, coalesce(n.w2, o.w2) AS w2, coalesce(n.w3, o.w3) AS w3,
       CASE WHEN n.w1 IS NOT NULL AND o.w1 IS NOT NULL THEN 'both' WHEN n.w1 IS NOT NULL THEN 'new_only'
            ELSE 'old_only' END AS status,
       n.probability AS new_probability, o.old_probability,
       CASE WHEN n.w1 IS NOT NULL AND o.w1 IS NOT NULL AND NOT isnan(o.old_probability)
            THEN n.probability - o.old_probability END AS diff
FROM model n FULL OUTER JOIN old2 o ON o.w1 = n.w1 AND o.w2 = n.w2 AND o.w3 = n.w3"""

PRIOR_AUDIT_SQL = f"""WITH {PARSED_PRIOR_CTE},
prior_seq AS (SELECT *, row_number() OVER (PARTITION BY file ORDER BY line_no) AS seq FROM prior)
SELECT 'lines' AS metric, CAST(count(*) AS BIGINT) AS value FROM prior
UNION ALL SELECT 'unparsable', CAST(count(*) FILTER (WHERE w1 IS NULL) AS BIGINT) FROM prior
UNION ALL SELECT 'nan', CAST(count(*) FILTER (WHERE isnan(probability)) AS BIGINT) FROM prior
UNION ALL SELECT 'above_one', CAST(count(*) FILTER (WHERE probability > 1 AND NOT isnan(probability)) AS BIGINT)
  FROM prior
UNION ALL SELECT 'repeated_triples', CAST(count(*) AS BIGINT) FROM (
  SELECT w1, w2, w3 FROM prior WHERE w1 IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'order_breaks', CAST(count(*) AS BIGINT) FROM prior_seq c
  JOIN prior_seq p ON p.file = c.file AND p.seq = c.seq - 1
  WHERE p.w1 > c.w1 OR (p.w1 = c.w1 AND p.w2 > c.w2)
     OR (p.w1 = c.w1 AND p.w2 = c.w2 AND NOT isnan(p.probability) AND NOT isnan(c.probability)
         AND p.probability < c.probability)"""
