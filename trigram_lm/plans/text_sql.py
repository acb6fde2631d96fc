"""DuckDB SQL that states what the plain-text, passage and document jobs return."""

from __future__ import annotations

from trigram_lm.plans.reference_sql import MODEL_OF_CORPUS_CTE, PREFIX_MODEL_CTE

_WS = "' ' || chr(9) || chr(13) || chr(10)"


def _windows_cte(table: str, id_col: str, text_col: str, extra: str = "", name: str = "win") -> str:
    """``<name>``: every three consecutive running-text tokens of each row of ``table``."""
    return f"""
{name}_tok AS (SELECT {id_col}{extra}, regexp_extract_all({text_col}, '[^ \\t\\r\\n]+') AS ts FROM {table}),
{name} AS (
  SELECT {id_col}{extra}, unnest(range(0, len(ts) - 2)) AS position, unnest(ts[1:len(ts) - 2]) AS w1,
         unnest(ts[2:len(ts) - 1]) AS w2, unnest(ts[3:len(ts)]) AS w3
  FROM {name}_tok WHERE len(ts) >= 3)"""


def _valid(word_class: str) -> str:
    return " AND ".join(f"regexp_full_match({w}, '{word_class}')" for w in ("w1", "w2", "w3"))


# Windows of passages, and the counts of their valid (Hebrew-letter) windows.
PASSAGE_TRIGRAMS_CTE = _windows_cte("passages", "passage_id", "body", ", year") + f""",
trigrams AS (
  SELECT w1, w2, w3, CAST(count(*) AS BIGINT) AS n3 FROM win WHERE {_valid('[א-ת]+')} GROUP BY w1, w2, w3)"""

# Windows of documents weighted 1 + doc_id mod 3, valid when all letters.
DOCUMENT_TRIGRAMS_CTE = _windows_cte("documents", "doc_id", "text") + f""",
trigrams AS (
  SELECT w1, w2, w3, CAST(sum(1 + doc_id % 3) AS BIGINT) AS n3 FROM win
  WHERE {_valid('\\p{L}+')} GROUP BY w1, w2, w3)"""

# Valid records of the plain-text corpus with a Latin alphabet.
TEXT_CORPUS_TRIGRAMS_CTE = f"""
lines AS (SELECT file, line_no, regexp_replace(line, '\\r$', '') AS value FROM text_corpus_lines),
fields AS (SELECT string_split(value, chr(9)) AS f FROM lines),
parsed AS (SELECT rtrim(f[1], ' ') AS f0, TRY_CAST(trim(f[3], {_WS}) AS BIGINT) AS match_count FROM fields),
trigrams AS (
  SELECT string_split(f0, ' ')[1] AS w1, string_split(f0, ' ')[2] AS w2, string_split(f0, ' ')[3] AS w3,
         CAST(sum(match_count) AS BIGINT) AS n3
  FROM parsed WHERE regexp_full_match(f0, '[A-Za-z]+ [A-Za-z]+ [A-Za-z]+') AND match_count >= 0
  GROUP BY ALL)"""

READ_TEXT_CORPUS_SQL = "SELECT file, line_no, regexp_replace(line, '\\r$', '') AS value FROM text_corpus_lines"

TEXT_CORPUS_MODEL_SQL = f"WITH {TEXT_CORPUS_TRIGRAMS_CTE},{PREFIX_MODEL_CTE}\nSELECT w1, w2, w3, probability FROM model"

PASSAGE_MODEL_SQL = f"WITH {PASSAGE_TRIGRAMS_CTE},{PREFIX_MODEL_CTE}\nSELECT w1, w2, w3, probability FROM model"

DOCUMENT_MODEL_SQL = f"WITH {DOCUMENT_TRIGRAMS_CTE},{PREFIX_MODEL_CTE}\nSELECT w1, w2, w3, probability FROM model"

PASSAGE_RECORDS_SQL = f"""WITH {_windows_cte('passages', 'passage_id', 'body', ', year')}
SELECT passage_id, CAST(position AS BIGINT) AS position, w1, w2, w3, year, CAST(1 AS BIGINT) AS match_count FROM win"""

PASSAGE_TRIGRAM_COUNTS_SQL = f"""WITH {_windows_cte('passages', 'passage_id', 'body')}
SELECT w1, w2, w3, CAST(count(*) AS BIGINT) AS n3, CAST(count(DISTINCT passage_id) AS BIGINT) AS passages
FROM win WHERE {_valid('[א-ת]+')} GROUP BY w1, w2, w3"""

DOCUMENT_TOP_CONTINUATIONS_SQL = f"""WITH {DOCUMENT_TRIGRAMS_CTE},{PREFIX_MODEL_CTE},
ranked AS (
  SELECT w1, w2, w3, probability,
         row_number() OVER (PARTITION BY w1, w2 ORDER BY probability DESC, w3) AS rank FROM model)
SELECT w1, w2, CAST(rank AS BIGINT) AS rank, w3, probability FROM ranked WHERE rank <= 5"""

DOCUMENT_PREFIX_ROLLUP_SQL = f"""WITH {DOCUMENT_TRIGRAMS_CTE}
SELECT w1, w2, w3, CAST(grouping(w1, w2, w3) AS BIGINT) AS level, CAST(sum(n3) AS BIGINT) AS n
FROM trigrams GROUP BY ROLLUP (w1, w2, w3)"""

SCORED_PASSAGES_SQL = f"""WITH {MODEL_OF_CORPUS_CTE},
{_windows_cte('passages', 'passage_id', 'body', name='pwin').strip()},
per AS (
  SELECT p.passage_id, count(*) AS windows, count(*) FILTER (WHERE m.probability > 0) AS covered,
         coalesce(sum(ln(m.probability)) FILTER (WHERE m.probability > 0), 0) AS log_prob
  FROM pwin p LEFT JOIN model m ON m.w1 = p.w1 AND m.w2 = p.w2 AND m.w3 = p.w3 GROUP BY p.passage_id)
SELECT s.passage_id, CAST(coalesce(windows, 0) AS BIGINT) AS windows, CAST(coalesce(covered, 0) AS BIGINT) AS covered,
       coalesce(log_prob, 0.0) AS log_prob
FROM passages s LEFT JOIN per USING (passage_id)"""

HELDOUT_ACCURACY_SQL = f"""WITH {_windows_cte('passages', 'passage_id', 'body')},
trigrams AS (
  SELECT w1, w2, w3, CAST(count(*) AS BIGINT) AS n3 FROM win
  WHERE passage_id % 10 <> 0 AND {_valid('[א-ת]+')} GROUP BY w1, w2, w3),
{PREFIX_MODEL_CTE.strip()},
best AS (
  SELECT w1, w2, w3 AS next_word FROM (
    SELECT w1, w2, w3, row_number() OVER (PARTITION BY w1, w2 ORDER BY probability DESC, w3) AS rn FROM model)
  WHERE rn = 1),
test AS (SELECT w1, w2, w3 FROM win WHERE passage_id % 10 = 0 AND {_valid('[א-ת]+')}),
judged AS (SELECT t.w3, b.next_word FROM test t LEFT JOIN best b ON b.w1 = t.w1 AND b.w2 = t.w2)
SELECT CAST(count(*) AS BIGINT) AS windows, CAST(count(next_word) AS BIGINT) AS covered,
       CAST(count(*) FILTER (WHERE next_word = w3) AS BIGINT) AS correct,
       count(*) FILTER (WHERE next_word = w3) / nullif(count(next_word), 0) AS accuracy
FROM judged"""
