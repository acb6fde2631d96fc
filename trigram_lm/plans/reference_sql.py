"""DuckDB SQL that states what the corpus jobs return, for checking them.

Each table is a view under its own name. The SQL is written for clarity, not scale:
it is the specification the Spark jobs are compared with, on small data.
"""

from __future__ import annotations

TAB = "chr(9)"
_WS = "' ' || chr(9) || chr(13) || chr(10)"

# Valid records of ngram_lines, each (shard, offset) once, and the count tables.
CORPUS_COUNTS_CTE = f"""
lines AS (SELECT DISTINCT shard, "offset", value FROM ngram_lines),
fields AS (SELECT shard, "offset", value, string_split(value, {TAB}) AS f FROM lines),
parsed AS (
  SELECT shard, "offset", value, rtrim(f[1], ' ') AS f0,
         TRY_CAST(trim(f[2], {_WS}) AS INTEGER) AS year,
         TRY_CAST(trim(f[3], {_WS}) AS BIGINT) AS match_count
  FROM fields),
records AS (
  SELECT shard, "offset", string_split(f0, ' ')[1] AS w1, string_split(f0, ' ')[2] AS w2,
         string_split(f0, ' ')[3] AS w3, year, match_count
  FROM parsed
  WHERE regexp_full_match(f0, '[א-ת]+ [א-ת]+ [א-ת]+') AND match_count >= 0),
trigrams AS (SELECT w1, w2, w3, CAST(sum(match_count) AS BIGINT) AS n3 FROM records GROUP BY w1, w2, w3)"""

# Pair, word and total counts, the prefix-mode count table and the scored model,
# over a ``trigrams(w1, w2, w3, n3)`` CTE.
PREFIX_MODEL_CTE = """
bigrams AS (SELECT w1 AS a, w2 AS b, CAST(sum(n3) AS BIGINT) AS n FROM trigrams GROUP BY w1, w2),
unigrams AS (SELECT w1 AS a, CAST(sum(n3) AS BIGINT) AS n FROM trigrams GROUP BY w1),
total AS (SELECT CAST(coalesce(sum(n3), 0) AS BIGINT) AS c0 FROM trigrams),
features AS (
  SELECT t.w1, t.w2, t.w3, t.n3, x.n AS c2, coalesce(y.n, 0) AS n2, coalesce(u.n, 0) AS c1,
         coalesce(v.n, 0) AS n1, (SELECT c0 FROM total) AS c0,
         y.n IS NOT NULL AS hit_n2, u.n IS NOT NULL AS hit_c1, v.n IS NOT NULL AS hit_n1
  FROM trigrams t
  JOIN bigrams x ON x.a = t.w1 AND x.b = t.w2
  LEFT JOIN bigrams y ON y.a = t.w2 AND y.b = t.w3
  LEFT JOIN unigrams u ON u.a = t.w2
  LEFT JOIN unigrams v ON v.a = t.w3),
weights AS (
  SELECT *, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3
  FROM features),
model AS (
  SELECT *, k3 * coalesce(n3 / nullif(c2, 0), 0)
            + (1 - k3) * k2 * coalesce(n2 / nullif(c1, 0), 0)
            + (1 - k3) * (1 - k2) * coalesce(n1 / nullif(c0, 0), 0) AS probability
  FROM weights)"""

MODEL_OF_CORPUS_CTE = CORPUS_COUNTS_CTE + "," + PREFIX_MODEL_CTE


def _with(cte: str, select: str) -> str:
    return f"WITH {cte}\n{select}"


TRIGRAM_COUNTS_SQL = _with(CORPUS_COUNTS_CTE, "SELECT w1, w2, w3, n3 FROM trigrams")
BIGRAM_PREFIX_COUNTS_SQL = _with(MODEL_OF_CORPUS_CTE, "SELECT a, b, n FROM bigrams")
UNIGRAM_PREFIX_COUNTS_SQL = _with(MODEL_OF_CORPUS_CTE, "SELECT a, n FROM unigrams")
CORPUS_TOTAL_SQL = _with(MODEL_OF_CORPUS_CTE, "SELECT c0 FROM total")
TRIGRAM_FEATURES_SQL = _with(MODEL_OF_CORPUS_CTE, "SELECT w1, w2, w3, n3, c2, n2, c1, n1, c0 FROM features")
CONTEXT_COUNT_SQL = _with(MODEL_OF_CORPUS_CTE, "SELECT w1, w2, w3, n3, c2 FROM features")
LAST_PAIR_COUNT_SQL = _with(MODEL_OF_CORPUS_CTE, "SELECT w1, w2, w3, n3, n2 FROM features")
MIDDLE_WORD_COUNT_SQL = _with(MODEL_OF_CORPUS_CTE, "SELECT w1, w2, w3, n3, c1 FROM features")
LAST_WORD_COUNT_SQL = _with(MODEL_OF_CORPUS_CTE, "SELECT w1, w2, w3, n3, n1 FROM features")
CORPUS_TOTAL_PER_TRIPLE_SQL = _with(MODEL_OF_CORPUS_CTE, "SELECT w1, w2, w3, n3, c0 FROM features")
INTERPOLATION_WEIGHTS_SQL = _with(MODEL_OF_CORPUS_CTE, "SELECT w1, w2, w3, n3, n2, k2, k3 FROM weights")
TRIGRAM_PROBABILITY_SQL = _with(
    MODEL_OF_CORPUS_CTE, "SELECT w1, w2, w3, n3, c2, n2, c1, n1, c0, probability FROM model"
)
CORPUS_MODEL_SQL = _with(MODEL_OF_CORPUS_CTE, "SELECT w1, w2, w3, probability FROM model")

PREFIX_COUNT_ROLLUP_SQL = _with(
    CORPUS_COUNTS_CTE,
    """SELECT w1, w2, w3, CAST(grouping(w1, w2, w3) AS BIGINT) AS level, CAST(sum(n3) AS BIGINT) AS n
FROM trigrams GROUP BY ROLLUP (w1, w2, w3)""",
)

POSITIONAL_COUNTS_SQL = _with(
    CORPUS_COUNTS_CTE,
    """SELECT w2, w3, CAST(grouping(w2, w3) AS BIGINT) AS level, CAST(sum(n3) AS BIGINT) AS n
FROM trigrams GROUP BY GROUPING SETS ((w2, w3), (w2), (w3))""",
)

VOCABULARY_COUNTS_SQL = _with(
    CORPUS_COUNTS_CTE,
    """, pos AS (
  SELECT w1 AS word, n3 AS first, 0 AS second, 0 AS third FROM trigrams
  UNION ALL SELECT w2, 0, n3, 0 FROM trigrams
  UNION ALL SELECT w3, 0, 0, n3 FROM trigrams)
SELECT word, CAST(sum(first) AS BIGINT) AS first, CAST(sum(second) AS BIGINT) AS second,
       CAST(sum(third) AS BIGINT) AS third
FROM pos GROUP BY word""",
)

COUNTS_BY_YEAR_SQL = _with(
    CORPUS_COUNTS_CTE,
    """SELECT year, CAST(count(*) AS BIGINT) AS records, CAST(sum(match_count) AS BIGINT) AS total,
       CAST(count(DISTINCT (w1, w2, w3)) AS BIGINT) AS triples
FROM records GROUP BY year""",
)

TRIGRAM_COUNTS_BY_DECADE_SQL = _with(
    CORPUS_COUNTS_CTE,
    """SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, w1, w2, w3, CAST(sum(match_count) AS BIGINT) AS n3
FROM records WHERE year IS NOT NULL GROUP BY ALL""",
)

LOOKUP_MISS_COUNTS_SQL = _with(
    MODEL_OF_CORPUS_CTE,
    """SELECT CAST(count(*) AS BIGINT) AS triples,
       CAST(count(*) FILTER (WHERE NOT hit_n2) AS BIGINT) AS missing_n2,
       CAST(count(*) FILTER (WHERE NOT hit_c1) AS BIGINT) AS missing_c1,
       CAST(count(*) FILTER (WHERE NOT hit_n1) AS BIGINT) AS missing_n1,
       CAST(count(*) FILTER (WHERE NOT (hit_n2 AND hit_c1 AND hit_n1)) AS BIGINT) AS any_miss
FROM features""",
)

FIRST_WORD_LOAD_SHARE_SQL = _with(
    MODEL_OF_CORPUS_CTE,
    """SELECT CAST(row_number() OVER (ORDER BY n DESC, a) AS BIGINT) AS rank, a AS word, n,
       n / (SELECT c0 FROM total) AS share
FROM unigrams ORDER BY n DESC, a LIMIT 20""",
)

TOP_CONTINUATIONS_SQL = _with(
    MODEL_OF_CORPUS_CTE,
    """, ranked AS (
  SELECT w1, w2, w3, probability,
         row_number() OVER (PARTITION BY w1, w2 ORDER BY probability DESC, w3) AS rank FROM model)
SELECT w1, w2, CAST(rank AS BIGINT) AS rank, w3, probability FROM ranked WHERE rank <= 5""",
)

SORT_BY_CONTEXT_SQL = _with(
    MODEL_OF_CORPUS_CTE,
    """SELECT w1, w2, w3, probability,
       CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY probability DESC, w3) AS BIGINT) AS position
FROM model""",
)

CONTEXT_PROBABILITY_MASS_SQL = _with(
    MODEL_OF_CORPUS_CTE,
    """SELECT w1, w2, CAST(count(*) AS BIGINT) AS continuations, sum(probability) AS mass, max(probability) AS top
FROM model GROUP BY w1, w2""",
)

CONTEXT_ENTROPY_SQL = _with(
    MODEL_OF_CORPUS_CTE,
    """, s AS (SELECT w1, w2, sum(probability) AS s FROM model GROUP BY w1, w2)
SELECT m.w1, m.w2,
       CASE WHEN any_value(s.s) > 0
            THEN -sum(CASE WHEN m.probability > 0 THEN (m.probability / s.s) * ln(m.probability / s.s) ELSE 0 END)
       END AS entropy
FROM model m JOIN s USING (w1, w2) GROUP BY m.w1, m.w2""",
)

MODEL_INVARIANT_CHECK_SQL = _with(
    MODEL_OF_CORPUS_CTE,
    """SELECT 'n3_le_c2' AS "check", CAST(count(*) FILTER (WHERE NOT n3 <= c2) AS BIGINT) AS violations FROM model
UNION ALL SELECT 'n2_le_c1', CAST(count(*) FILTER (WHERE NOT n2 <= c1) AS BIGINT) FROM model
UNION ALL SELECT 'c2_le_c0', CAST(count(*) FILTER (WHERE NOT c2 <= c0) AS BIGINT) FROM model
UNION ALL SELECT 'probability_in_unit_interval',
       CAST(count(*) FILTER (WHERE NOT (probability >= 0 AND probability <= 1)) AS BIGINT) FROM model""",
)

CORPUS_FUNNEL_COUNTS_SQL = _with(
    MODEL_OF_CORPUS_CTE,
    """, classified AS (
  SELECT CASE WHEN len(string_split(f0, ' ')) <> 3 THEN 'arity'
              WHEN NOT list_bool_and(list_transform(string_split(f0, ' '), lambda t: regexp_full_match(t, '[א-ת]+')))
                THEN 'alphabet'
              WHEN match_count IS NULL OR match_count < 0 THEN 'bad_count' END AS reason
  FROM parsed)
SELECT 'input_rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM ngram_lines
UNION ALL SELECT 'distinct_records', CAST(count(*) AS BIGINT) FROM classified
UNION ALL SELECT 'arity_rejects', CAST(count(*) FILTER (WHERE reason = 'arity') AS BIGINT) FROM classified
UNION ALL SELECT 'alphabet_rejects', CAST(count(*) FILTER (WHERE reason = 'alphabet') AS BIGINT) FROM classified
UNION ALL SELECT 'bad_count_rejects', CAST(count(*) FILTER (WHERE reason = 'bad_count') AS BIGINT) FROM classified
UNION ALL SELECT 'valid_records', CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) FROM classified
UNION ALL SELECT 'distinct_triples', CAST(count(*) AS BIGINT) FROM trigrams
UNION ALL SELECT 'distinct_pairs', CAST(count(*) AS BIGINT) FROM bigrams
UNION ALL SELECT 'distinct_first_words', CAST(count(*) AS BIGINT) FROM unigrams""",
)

QUARANTINE_REJECTED_RECORDS_SQL = _with(
    CORPUS_COUNTS_CTE,
    """, classified AS (
  SELECT shard, "offset", value,
         CASE WHEN len(string_split(f0, ' ')) <> 3 THEN 'arity'
              WHEN NOT list_bool_and(list_transform(string_split(f0, ' '), lambda t: regexp_full_match(t, '[א-ת]+')))
                THEN 'alphabet'
              WHEN match_count IS NULL OR match_count < 0 THEN 'bad_count' END AS reason
  FROM parsed)
SELECT shard, "offset", value, reason FROM classified WHERE reason IS NOT NULL""",
)

DEDUPE_SEQUENCE_RECORDS_SQL = 'SELECT DISTINCT shard, "offset", value FROM ngram_lines'

PARSE_NGRAM_RECORDS_SQL = _with(
    CORPUS_COUNTS_CTE,
    """SELECT shard, "offset", string_split(f0, ' ') AS tokens, year, match_count FROM parsed""",
)

FILTER_TRIGRAM_ARITY_SQL = _with(
    CORPUS_COUNTS_CTE,
    """SELECT shard, "offset", string_split(f0, ' ')[1] AS w1, string_split(f0, ' ')[2] AS w2,
       string_split(f0, ' ')[3] AS w3, value
FROM parsed WHERE len(string_split(f0, ' ')) = 3""",
)

FILTER_ALPHABET_SQL = _with(
    CORPUS_COUNTS_CTE,
    """SELECT shard, "offset", string_split(f0, ' ')[1] AS w1, string_split(f0, ' ')[2] AS w2,
       string_split(f0, ' ')[3] AS w3
FROM parsed WHERE regexp_full_match(f0, '[א-ת]+ [א-ת]+ [א-ת]+')""",
)

CARRY_MODEL_CTE = (
    CORPUS_COUNTS_CTE
    + ","
    + PREFIX_MODEL_CTE
    + """,
pair_keys AS (
  SELECT a, b, n, 0 AS probe FROM bigrams
  UNION ALL SELECT DISTINCT w2, w3, NULL, 1 FROM trigrams),
pair_fill AS (
  SELECT a, b, probe, coalesce(last_value(n IGNORE NULLS) OVER (
    ORDER BY a, b, probe ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS n
  FROM pair_keys),
word_keys AS (
  SELECT a, n, 0 AS probe FROM unigrams
  UNION ALL SELECT DISTINCT w, NULL, 1 FROM (SELECT w2 AS w FROM trigrams UNION SELECT w3 FROM trigrams)),
word_fill AS (
  SELECT a, probe, coalesce(last_value(n IGNORE NULLS) OVER (
    ORDER BY a, probe ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS n
  FROM word_keys),
carry_features AS (
  SELECT t.w1, t.w2, t.w3, t.n3, t.c2, p.n AS n2, u.n AS c1, v.n AS n1, t.c0
  FROM features t
  JOIN pair_fill p ON p.probe = 1 AND p.a = t.w2 AND p.b = t.w3
  JOIN word_fill u ON u.probe = 1 AND u.a = t.w2
  JOIN word_fill v ON v.probe = 1 AND v.a = t.w3),
carry_model AS (
  SELECT *, k3 * coalesce(n3 / nullif(c2, 0), 0)
            + (1 - k3) * k2 * coalesce(n2 / nullif(c1, 0), 0)
            + (1 - k3) * (1 - k2) * coalesce(n1 / nullif(c0, 0), 0) AS probability
  FROM (SELECT *, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3
        FROM carry_features))"""
)

COUNTS_ASOF_SQL = _with(CARRY_MODEL_CTE, "SELECT w1, w2, w3, n3, n2, c1, n1 FROM carry_features")
CARRY_MODEL_SQL = _with(CARRY_MODEL_CTE, "SELECT w1, w2, w3, probability FROM carry_model")
CARRY_VS_PREFIX_DIFF_SQL = _with(
    CARRY_MODEL_CTE,
    """SELECT m.w1, m.w2, m.w3, m.probability AS prefix_probability, c.probability AS carry_probability
FROM model m JOIN carry_model c USING (w1, w2, w3)
WHERE NOT (m.hit_n2 AND m.hit_c1 AND m.hit_n1)""",
)

POSITIONAL_MODEL_SQL = _with(
    CORPUS_COUNTS_CTE,
    """, f AS (
  SELECT w1, w2, w3, n3,
         sum(n3) OVER (PARTITION BY w1, w2) AS c2, sum(n3) OVER (PARTITION BY w2, w3) AS n2,
         sum(n3) OVER (PARTITION BY w2) AS c1, sum(n3) OVER (PARTITION BY w3) AS n1,
         sum(n3) OVER () AS c0
  FROM trigrams),
w AS (SELECT *, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3 FROM f)
SELECT w1, w2, w3,
       k3 * coalesce(n3 / nullif(c2, 0), 0) + (1 - k3) * k2 * coalesce(n2 / nullif(c1, 0), 0)
       + (1 - k3) * (1 - k2) * coalesce(n1 / nullif(c0, 0), 0) AS probability
FROM w""",
)

CENTURY_MODEL_SQL = _with(
    CORPUS_COUNTS_CTE,
    """, t AS (
  SELECT CAST(floor(year / 100) * 100 AS INTEGER) AS century, w1, w2, w3, CAST(sum(match_count) AS BIGINT) AS n3
  FROM records WHERE year IS NOT NULL GROUP BY ALL),
b AS (SELECT century, w1 AS a, w2 AS b, sum(n3) AS n FROM t GROUP BY ALL),
u AS (SELECT century, w1 AS a, sum(n3) AS n FROM t GROUP BY ALL),
tot AS (SELECT century, sum(n3) AS c0 FROM t GROUP BY ALL),
f AS (
  SELECT t.century, t.w1, t.w2, t.w3, t.n3, x.n AS c2, coalesce(y.n, 0) AS n2, coalesce(p.n, 0) AS c1,
         coalesce(q.n, 0) AS n1, tot.c0
  FROM t JOIN b x ON x.century = t.century AND x.a = t.w1 AND x.b = t.w2
  LEFT JOIN b y ON y.century = t.century AND y.a = t.w2 AND y.b = t.w3
  LEFT JOIN u p ON p.century = t.century AND p.a = t.w2
  LEFT JOIN u q ON q.century = t.century AND q.a = t.w3
  JOIN tot ON tot.century = t.century),
w AS (SELECT *, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3 FROM f)
SELECT century, w1, w2, w3,
       k3 * coalesce(n3 / nullif(c2, 0), 0) + (1 - k3) * k2 * coalesce(n2 / nullif(c1, 0), 0)
       + (1 - k3) * (1 - k2) * coalesce(n1 / nullif(c0, 0), 0) AS probability
FROM w""",
)

PERSISTED_COUNTS_SQL = TRIGRAM_FEATURES_SQL

EXPORTED_MODEL_LINES_SQL = _with(
    MODEL_OF_CORPUS_CTE,
    """SELECT CAST(row_number() OVER (ORDER BY w1, w2, probability DESC, w3) - 1 AS BIGINT) AS position,
       w1 || ' ' || w2 || ' ' || w3 || chr(9) || CAST(probability AS VARCHAR) AS line
FROM model""",
)

SHARD_MERGED_COUNTS_SQL = _with(
    CORPUS_COUNTS_CTE,
    """SELECT w1, w2, w3, CAST(sum(match_count) AS BIGINT) AS n3, CAST(count(DISTINCT shard) AS BIGINT) AS shards
FROM records GROUP BY w1, w2, w3""",
)

CENTURY_WORD_SHIFT_SQL = _with(
    CORPUS_COUNTS_CTE,
    """, w AS (
  SELECT CAST(floor(year / 100) * 100 AS INTEGER) AS century, w1 AS word, CAST(sum(match_count) AS BIGINT) AS n
  FROM records WHERE year IS NOT NULL GROUP BY ALL),
t AS (SELECT century, sum(n) AS total FROM w GROUP BY century),
s AS (SELECT w.century, w.word, w.n, w.n / t.total AS share FROM w JOIN t USING (century))
SELECT s.century, s.word, s.n, s.share,
       CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.century = s.century - 100)
            THEN s.share - coalesce(p.share, 0) END AS change
FROM s LEFT JOIN s p ON p.century = s.century - 100 AND p.word = s.word""",
)
