"""Reference SQL (DuckDB dialect) for jobs of :mod:`lexirank.plans.collection`.

The statements restate the collection search with the same inline stop list,
lemma map and default keywords, over the raw ``documents`` view.
"""

DOCUMENTS_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(coalesce(text, ''), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM documents)
GROUP BY word"""

DOCUMENTS_TERM_SEARCH_SQL = r"""
WITH
stop_words AS (
  SELECT unnest(['the', 'of', 'and', 'to', 'a', 'in', 'is', 'de', 'la', 'que', 'el', 'en', 'y',
                 'los', 'es', 'le', 'les', 'der', 'die', 'und', '.', ',', '!', '#', '&']) AS word
),
lemmas AS (
  SELECT * FROM (VALUES ('is', 'be'), ('are', 'be'), ('was', 'be'), ('las', 'el'), ('una', 'un'), ('ños', 'ño'))
  AS t(form, lemma)
),
occ AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i' || chr(775))),
    '[\p{L}\p{M}\p{N}_]+(?:[-./\x27][\p{L}\p{M}\p{N}_]+|[,:]\p{N}+){0,32}|\.\.\.|[^\t-\r\x1c-\x1f\x85\p{Z}]')) AS token
  FROM documents
),
lt AS (
  SELECT o.doc_id, coalesce(l.lemma, o.token) AS term, s.word IS NOT NULL AS is_stop
  FROM occ o LEFT JOIN lemmas l ON o.token = l.form LEFT JOIN stop_words s ON o.token = s.word
),
vocab AS (SELECT DISTINCT term FROM lt WHERE NOT is_stop),
counts AS (SELECT doc_id, term, count(*)::BIGINT AS tf FROM lt WHERE term IN (SELECT term FROM vocab) GROUP BY 1, 2),
postings AS (SELECT doc_id, term, tf, sum(tf * tf) OVER (PARTITION BY doc_id) AS norm2 FROM counts),
qv AS (
  SELECT term FROM (SELECT DISTINCT unnest(['ción', 'mente', 'ado', 'ño', 'amarillo']) AS term)
  WHERE term IN (SELECT term FROM vocab)
),
qn AS (SELECT count(*)::DOUBLE AS qnorm2 FROM qv),
dots AS (SELECT p.doc_id, any_value(p.norm2) AS norm2, sum(p.tf) AS dot FROM postings p JOIN qv USING (term) GROUP BY 1),
scored AS (SELECT doc_id, dot::DOUBLE / sqrt(norm2::DOUBLE * qnorm2) AS score FROM dots, qn),
ranked AS (
  SELECT doc_id, score, row_number() OVER (ORDER BY round(score, 6) DESC, doc_id) AS rank FROM scored WHERE score > 0
)
SELECT rank::BIGINT AS rank, r.doc_id, r.score, d.text
FROM ranked r JOIN documents d USING (doc_id) WHERE rank <= 10"""

BENCHMARK_TEXT_SEARCH_SQL = r"""
WITH
stop_words AS (
  SELECT unnest(['the', 'of', 'and', 'to', 'a', 'in', 'is', 'de', 'la', 'que', 'el', 'en', 'y',
                 'los', 'es', 'le', 'les', 'der', 'die', 'und', '.', ',', '!', '#', '&']) AS word
),
lemmas AS (
  SELECT * FROM (VALUES ('is', 'be'), ('are', 'be'), ('was', 'be'), ('las', 'el'), ('una', 'un'), ('ños', 'ño'))
  AS t(form, lemma)
),
occ AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i' || chr(775))),
    '[\p{L}\p{M}\p{N}_]+(?:[-./\x27][\p{L}\p{M}\p{N}_]+|[,:]\p{N}+){0,32}|\.\.\.|[^\t-\r\x1c-\x1f\x85\p{Z}]')) AS token
  FROM documents
),
lt AS (
  SELECT o.doc_id, coalesce(l.lemma, o.token) AS term, s.word IS NOT NULL AS is_stop
  FROM occ o LEFT JOIN lemmas l ON o.token = l.form LEFT JOIN stop_words s ON o.token = s.word
),
vocab AS (SELECT DISTINCT term FROM lt WHERE NOT is_stop),
counts AS (SELECT doc_id, term, count(*)::BIGINT AS tf FROM lt WHERE term IN (SELECT term FROM vocab) GROUP BY 1, 2),
postings AS (SELECT doc_id, term, tf, sum(tf * tf) OVER (PARTITION BY doc_id) AS norm2 FROM counts),
pieces AS (
  SELECT item_id, lower(replace(unnest(regexp_extract_all(coalesce(text, ''), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')), 'İ', 'i' || chr(775))) AS lp
  FROM benchmark
),
qv AS (
  SELECT item_id, coalesce(l.lemma, p.lp) AS term, count(*)::BIGINT AS weight
  FROM pieces p LEFT JOIN lemmas l ON p.lp = l.form GROUP BY 1, 2
  HAVING coalesce(l.lemma, p.lp) IN (SELECT term FROM vocab)
),
qn AS (SELECT item_id, sum(weight * weight)::DOUBLE AS qnorm2 FROM qv GROUP BY 1),
dots AS (
  SELECT q.item_id, p.doc_id, any_value(p.norm2) AS norm2, sum(p.tf * q.weight) AS dot
  FROM postings p JOIN qv q USING (term) GROUP BY 1, 2
),
scored AS (
  SELECT d.item_id, d.doc_id, d.dot::DOUBLE / sqrt(d.norm2::DOUBLE * n.qnorm2) AS score
  FROM dots d JOIN qn n USING (item_id)
),
ranked AS (
  SELECT item_id, doc_id, score,
         row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, doc_id) AS rank
  FROM scored WHERE score > 0
)
SELECT item_id, rank::BIGINT AS rank, doc_id, score FROM ranked WHERE rank <= 10"""
