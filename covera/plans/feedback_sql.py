"""DuckDB SQL for the feedback text jobs."""

_CLEAN = r"""
fb AS (SELECT DISTINCT ON (feedback_id) * FROM feedback),
cl AS (SELECT feedback_id,
  array_to_string(list_filter(string_split_regex(trim(lower(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '^\s*[Rr][Tt]\b', ' '),
      '@[A-Za-z0-9_]+', '', 'g'), 'https?://\S*', ' ', 'g'), '[^A-Za-z]', ' ', 'g'))), '\s+'),
    lambda w: length(w) >= 3), ' ') AS clean_text
  FROM fb WHERE text IS NOT NULL)
"""

CLEAN_FEEDBACK_TEXT_SQL = f"WITH {_CLEAN} SELECT feedback_id, clean_text FROM cl"

TEXT_STATS_SQL = f"""WITH {_CLEAN},
s AS (SELECT feedback_id, CAST(length(clean_text) AS INTEGER) AS n_chars,
             CAST(CASE WHEN clean_text = '' THEN 0 ELSE len(string_split(clean_text, ' ')) END AS INTEGER) AS n_words
      FROM cl)
SELECT * FROM s WHERE n_words >= 4"""

_LEX = ("(VALUES ('good', 1.9), ('great', 3.1), ('helpful', 1.8), ('quick', 1.0), ('happy', 2.7), "
        "('excellent', 3.2), ('easy', 1.9), ('fair', 1.3), ('bad', -2.5), ('slow', -1.2), ('rude', -2.0), "
        "('poor', -2.1), ('delay', -1.5), ('unfair', -2.1), ('terrible', -2.5), ('worst', -3.1)) lex(w, v)")

_TOKENS = f"""{_CLEAN},
tk0 AS (SELECT feedback_id, unnest(ws) AS w, unnest(range(1, len(ws) + 1)) AS i,
               list_position(ws, 'but') AS but_at
        FROM (SELECT feedback_id, CASE WHEN clean_text = '' THEN []::VARCHAR[]
                                       ELSE string_split(clean_text, ' ') END AS ws FROM cl)),
tk AS (SELECT *, lag(w, 1) OVER o AS p1, lag(w, 2) OVER o AS p2, lag(w, 3) OVER o AS p3
       FROM tk0 WINDOW o AS (PARTITION BY feedback_id ORDER BY i))
"""

LEXICON_SCORE_SQL = f"""WITH {_TOKENS}
SELECT cl.feedback_id, coalesce((SELECT sum(CAST(lex.v AS DOUBLE)) FROM tk JOIN {_LEX} ON lex.w = tk.w
                                 WHERE tk.feedback_id = cl.feedback_id), 0.0) AS score
FROM cl"""

FEEDBACK_POLARITY_SQL = f"""WITH {_TOKENS},
v0 AS (SELECT tk.*, CAST(lex.v AS DOUBLE) AS base FROM tk LEFT JOIN {_LEX} ON lex.w = tk.w),
v1 AS (SELECT *, CASE WHEN coalesce(p1, '') IN ('not', 'never', 'no') OR coalesce(p2, '') IN ('not', 'never', 'no')
                        OR coalesce(p3, '') IN ('not', 'never', 'no') THEN base * -0.74
                      ELSE base END AS v FROM v0),
v2 AS (SELECT *, CASE WHEN coalesce(p1, '') IN ('very', 'extremely', 'really') THEN v + sign(v) * 0.293
                      ELSE v END AS vb FROM v1),
v3 AS (SELECT *, CASE WHEN coalesce(but_at, 0) = 0 THEN vb WHEN i < but_at THEN vb * 0.5
                      WHEN i > but_at THEN vb * 1.5 ELSE vb END AS vf FROM v2),
a AS (SELECT feedback_id, sum(vf) AS s, count(vf) AS nl,
             coalesce(sum(CASE WHEN vf > 0 THEN vf ELSE 0 END), 0) AS pos,
             coalesce(sum(CASE WHEN vf < 0 THEN -vf ELSE 0 END), 0) AS neg,
             count(*) - count(vf) AS neu FROM v3 GROUP BY 1),
r AS (SELECT cl.feedback_id, CASE WHEN coalesce(a.nl, 0) > 0 THEN a.s / sqrt(a.s * a.s + 15) ELSE 0.0 END AS compound,
             coalesce(a.pos, 0.0) AS pos, coalesce(a.neg, 0.0) AS neg, CAST(coalesce(a.neu, 0) AS DOUBLE) AS neu
      FROM cl LEFT JOIN a USING (feedback_id))
SELECT feedback_id, compound,
       CASE WHEN pos + neg + neu > 0 THEN neg / (pos + neg + neu) ELSE 0.0 END AS neg,
       CASE WHEN pos + neg + neu > 0 THEN neu / (pos + neg + neu) ELSE 0.0 END AS neu,
       CASE WHEN pos + neg + neu > 0 THEN pos / (pos + neg + neu) ELSE 0.0 END AS pos,
       CAST(CASE WHEN compound < 0 THEN 1 WHEN compound <= 0.4 THEN 2 ELSE 3 END AS INTEGER) AS sentiment_class
FROM r"""

POLAR_WORDS_SQL = f"""WITH {_TOKENS},
v AS (SELECT tk.*, CAST(lex.v AS DOUBLE) AS val FROM tk LEFT JOIN {_LEX} ON lex.w = tk.w),
mn AS (SELECT feedback_id, arg_min(w, (val, i)) AS most_negative FROM v WHERE val < 0 GROUP BY 1),
mp AS (SELECT feedback_id, arg_min(w, (-val, i)) AS most_positive FROM v WHERE val > 0 GROUP BY 1),
nu AS (SELECT feedback_id, arg_min(w, i) AS neutral FROM v WHERE val IS NULL GROUP BY 1)
SELECT cl.feedback_id, mn.most_negative, nu.neutral, mp.most_positive
FROM cl LEFT JOIN mn USING (feedback_id) LEFT JOIN nu USING (feedback_id) LEFT JOIN mp USING (feedback_id)"""

_NORM = f"""{_CLEAN},
st AS (SELECT feedback_id, clean_text FROM cl
       WHERE (CASE WHEN clean_text = '' THEN 0 ELSE len(string_split(clean_text, ' ')) END) >= 4),
nt AS (SELECT feedback_id, list_transform(list_filter(string_split(clean_text, ' '),
          lambda w: w NOT IN ('the', 'was', 'and', 'for', 'with', 'about', 'they', 'this', 'after')),
          lambda w: CASE w WHEN 'payments' THEN 'payment' WHEN 'claims' THEN 'claim'
                           WHEN 'delays' THEN 'delay' WHEN 'agents' THEN 'agent'
                           WHEN 'letters' THEN 'letter' ELSE w END) AS tokens FROM st)
"""

NORMALIZE_TEXT_SQL = f"WITH {_NORM} SELECT feedback_id, tokens FROM nt"

BAG_OF_WORDS_SQL = r"""
WITH fb AS (SELECT DISTINCT ON (feedback_id) * FROM feedback WHERE text IS NOT NULL),
t AS (SELECT feedback_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]{2,}')) AS term FROM fb)
SELECT feedback_id, term, count(*) AS count FROM t GROUP BY 1, 2
"""

TFIDF_VECTORS_SQL = f"""WITH {_NORM},
t AS (SELECT feedback_id, unnest(tokens) AS term FROM nt),
c AS (SELECT feedback_id, term, count(*) AS tf FROM t GROUP BY 1, 2),
d AS (SELECT term, count(*) AS df FROM c GROUP BY 1 HAVING count(*) >= 10),
n AS (SELECT count(*) AS n FROM nt),
w AS (SELECT c.feedback_id, c.term, c.tf * (ln((1 + n.n) / (1 + d.df)) + 1) AS w FROM c JOIN d USING (term), n),
nr AS (SELECT feedback_id, sqrt(sum(w * w)) AS norm FROM w GROUP BY 1)
SELECT feedback_id, term, w / norm AS weight FROM w JOIN nr USING (feedback_id) WHERE w / norm > 0"""

TOP_TERMS_SQL = f"""WITH {_NORM}, pol AS ({FEEDBACK_POLARITY_SQL}),
t AS (SELECT nt.feedback_id, unnest(nt.tokens) AS term FROM nt),
c AS (SELECT pol.sentiment_class, t.term, count(*) AS count FROM t JOIN pol USING (feedback_id) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY sentiment_class ORDER BY count DESC, term) AS rank FROM c)
SELECT sentiment_class, CAST(rank AS INTEGER) AS rank, term, count FROM r WHERE rank <= 20"""

UNIFY_FEEDBACK_SQL = """
SELECT feedback_id, source, company, nullif(trim(location), '') AS location, trim(text) AS text, date
FROM (SELECT DISTINCT ON (feedback_id) * FROM feedback) WHERE source IN ('review', 'post')
"""

FEEDBACK_STREAM_SCORES_SQL = f"""WITH pol AS ({FEEDBACK_POLARITY_SQL})
SELECT f.feedback_id, f.source, f.company, f.date, pol.compound, pol.sentiment_class
FROM (SELECT DISTINCT ON (feedback_id) * FROM feedback WHERE text IS NOT NULL) f JOIN pol USING (feedback_id)
"""
