"""DuckDB SQL that states what the word jobs return."""

from __future__ import annotations

from trigram_lm.plans.reference_sql import MODEL_OF_CORPUS_CTE

COLLOCATIONS_SQL = f"""WITH {MODEL_OF_CORPUS_CTE},
seconds AS (SELECT b, sum(n) AS cb FROM bigrams GROUP BY b),
cells AS (
  SELECT a, b, p.n, u.n AS ca, cb, CAST(total.c0 AS DOUBLE) AS c0, CAST(u.n AS DOUBLE) * cb / total.c0 AS expected
  FROM total, bigrams p JOIN unigrams u USING (a) JOIN seconds USING (b)),
parts AS (
  SELECT a, b, n, expected, unnest([
    {{'cell': n, 'e': expected}}, {{'cell': ca - n, 'e': ca * (c0 - cb) / c0}},
    {{'cell': cb - n, 'e': (c0 - ca) * cb / c0}}, {{'cell': c0 - ca - cb + n, 'e': (c0 - ca) * (c0 - cb) / c0}}]) AS p
  FROM cells WHERE n > expected)
SELECT a, b, n, expected, 2 * sum(CASE WHEN p.cell > 0 THEN p.cell * ln(p.cell / p.e) ELSE 0 END) AS strength
FROM parts GROUP BY a, b, n, expected HAVING strength >= 10.83"""
