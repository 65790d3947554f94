"""Reference SQL (DuckDB dialect) for jobs of :mod:`lexirank.plans.news`.

Each constant states, over the raw tables registered as views under their
own names, the rows a job must return. They are independent restatements of
the job definitions, used to test the Spark jobs.

DuckDB lower-cases ``İ`` to a bare ``i``; the statements spell out the full
Unicode mapping (``i`` followed by U+0307) before calling ``lower``.
"""

# Documents: one per distinct (file_name, line_no), numbered in that order.
_DOCS = r"""
docs AS (
  SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS doc_id,
         file_name, line_no, outlet, arrived_at, coalesce(text, '') AS text,
         CASE WHEN regexp_matches(coalesce(text, ''), '[^\t-\r\x1c-\x1f\x85\p{Z}]') THEN 'ok' ELSE 'empty' END AS status
  FROM (SELECT DISTINCT ON (file_name, line_no) * FROM news_lines)
)"""

_LEXICON = r"""
stop AS (
  SELECT DISTINCT lower(replace(regexp_replace(entry, '\r$', ''), 'İ', 'i' || chr(775))) AS word
  FROM stop_lines WHERE list_name = 'es_base'
),
stop_words AS (SELECT word FROM stop WHERE word <> ''),
lemma_fields AS (
  SELECT dict_name, line_no, regexp_extract_all(line, '[^\t-\r\x1c-\x1f\x85\p{Z}]+') AS f FROM lemma_lines
),
lemmas AS (
  SELECT f[1] AS form,
         arg_max(f[2], (CASE dict_name WHEN 'es_principal' THEN 1 WHEN 'es_correcciones' THEN 2 ELSE 0 END)
                       * 10000000000 + line_no) AS lemma
  FROM lemma_fields WHERE len(f) >= 2 GROUP BY 1
)"""

_INDEX = r"""
occ AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))),
    '[\p{L}\p{M}\p{N}_]+(?:[-./\x27][\p{L}\p{M}\p{N}_]+|[,:]\p{N}+){0,32}|\.\.\.|[^\t-\r\x1c-\x1f\x85\p{Z}]')) AS token
  FROM docs
),
lt AS (
  SELECT o.doc_id, o.token, coalesce(l.lemma, o.token) AS term, s.word IS NOT NULL AS is_stop
  FROM occ o LEFT JOIN lemmas l ON o.token = l.form LEFT JOIN stop_words s ON o.token = s.word
),
vocab AS (SELECT DISTINCT term FROM lt WHERE NOT is_stop),
counts AS (SELECT doc_id, term, count(*)::BIGINT AS tf FROM lt WHERE term IN (SELECT term FROM vocab) GROUP BY 1, 2),
postings AS (SELECT doc_id, term, tf, (sum(tf * tf) OVER (PARTITION BY doc_id))::BIGINT AS norm2 FROM counts)"""

_REQUESTS = r"""
requests AS (
  SELECT request_id, received_at,
         CASE WHEN m IN ('terms', 'text') THEN m END AS mode_norm,
         CASE WHEN m = 'terms' THEN list_filter(coalesce(terms, []::VARCHAR[]), lambda x: x IS NOT NULL) END AS terms,
         CASE WHEN m = 'text' THEN coalesce(query_text, '') END AS query_text,
         (CASE WHEN k IS NULL THEN 10 WHEN k <= 0 THEN 0 ELSE k END)::INTEGER AS k_eff
  FROM (SELECT *, lower(regexp_replace(mode, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS m
        FROM (SELECT DISTINCT ON (request_id) * FROM search_log))
)"""

WORD_COUNT_SQL = (
    "WITH" + _DOCS + r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM docs)
GROUP BY word"""
)

CORPUS_INGEST_SQL = "WITH" + _DOCS + "\nSELECT doc_id, file_name, line_no, outlet, arrived_at, text, status FROM docs"

BUILD_SEARCH_INDEX_SQL = "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + "\nSELECT doc_id, term, tf, norm2 FROM postings"

LOAD_LEMMA_DICTIONARY_SQL = "WITH" + _LEXICON + "\nSELECT form, lemma FROM lemmas"

LOAD_STOP_LIST_SQL = "WITH" + _LEXICON + "\nSELECT word FROM stop_words"

NORMALIZE_SEARCH_REQUESTS_SQL = (
    "WITH" + _REQUESTS + "\nSELECT request_id, received_at, mode_norm, terms, query_text, k_eff FROM requests"
)

TERM_LIST_SEARCH_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + "," + _REQUESTS + r""",
asked AS (
  SELECT terms FROM requests WHERE mode_norm = 'terms'
  GROUP BY terms ORDER BY count(*) DESC, min(request_id) LIMIT 1
),
q AS (SELECT DISTINCT unnest(terms) AS term FROM asked),
qv AS (SELECT term FROM q WHERE term IN (SELECT term FROM vocab)),
qn AS (SELECT count(*)::DOUBLE AS qnorm2 FROM qv),
dots AS (
  SELECT p.doc_id, any_value(p.norm2) AS norm2, sum(p.tf)::BIGINT AS dot
  FROM postings p JOIN qv USING (term) GROUP BY p.doc_id
),
scored AS (
  SELECT doc_id, dot::DOUBLE / sqrt(norm2::DOUBLE * qnorm2) AS score FROM dots, qn WHERE norm2 * qnorm2 > 0
),
ranked AS (
  SELECT doc_id, score, row_number() OVER (ORDER BY round(score, 6) DESC, doc_id) AS rank
  FROM scored WHERE score > 0
)
SELECT rank::BIGINT AS rank, r.doc_id, d.file_name, d.line_no, r.score, d.text
FROM ranked r JOIN docs d USING (doc_id) WHERE rank <= 10"""
)

SEARCH_LOG_BATCH_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + "," + _REQUESTS + r""",
qv_terms AS (
  SELECT DISTINCT request_id, unnest(terms) AS term, 1::BIGINT AS weight FROM requests
  WHERE mode_norm = 'terms' AND k_eff > 0
),
pieces AS (
  SELECT request_id, unnest(regexp_extract_all(query_text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS piece
  FROM requests WHERE mode_norm = 'text' AND k_eff > 0
),
qv_text AS (
  SELECT request_id, coalesce(l.lemma, p.lp) AS term, count(*)::BIGINT AS weight
  FROM (SELECT request_id, lower(replace(piece, 'İ', 'i' || chr(775))) AS lp FROM pieces) p
  LEFT JOIN lemmas l ON p.lp = l.form GROUP BY 1, 2
),
qv AS (
  SELECT * FROM (SELECT * FROM qv_terms UNION ALL SELECT * FROM qv_text)
  WHERE term IN (SELECT term FROM vocab)
),
qn AS (SELECT request_id, sum(weight * weight)::DOUBLE AS qnorm2 FROM qv GROUP BY 1),
dots AS (
  SELECT q.request_id, p.doc_id, any_value(p.norm2) AS norm2, sum(p.tf * q.weight)::BIGINT AS dot
  FROM postings p JOIN qv q USING (term) GROUP BY 1, 2
),
scored AS (
  SELECT d.request_id, d.doc_id, d.dot::DOUBLE / sqrt(d.norm2::DOUBLE * n.qnorm2) AS score
  FROM dots d JOIN qn n USING (request_id)
),
ranked AS (
  SELECT request_id, doc_id, score,
         row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, doc_id) AS rank
  FROM scored WHERE score > 0
)
SELECT r.request_id, r.rank::BIGINT AS rank, r.doc_id, r.score
FROM ranked r JOIN requests q USING (request_id) WHERE r.rank <= q.k_eff"""
)

FREE_TEXT_SCORING_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + "," + _REQUESTS + r""",
asked AS (
  SELECT query_text FROM requests WHERE mode_norm = 'text'
  GROUP BY query_text ORDER BY count(*) DESC, min(request_id) LIMIT 1
),
pieces AS (
  SELECT lower(replace(unnest(regexp_extract_all(query_text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')), 'İ', 'i' || chr(775))) AS lp
  FROM asked
),
qv AS (
  SELECT coalesce(l.lemma, p.lp) AS term, count(*)::BIGINT AS weight
  FROM pieces p LEFT JOIN lemmas l ON p.lp = l.form
  GROUP BY 1 HAVING coalesce(l.lemma, p.lp) IN (SELECT term FROM vocab)
),
qn AS (SELECT sum(weight * weight)::DOUBLE AS qnorm2 FROM qv),
dots AS (
  SELECT p.doc_id, any_value(p.norm2) AS norm2, sum(p.tf * q.weight)::BIGINT AS dot
  FROM postings p JOIN qv q USING (term) GROUP BY 1
)
SELECT d.doc_id, coalesce(t.dot::DOUBLE / sqrt(t.norm2::DOUBLE * qn.qnorm2), 0.0) AS score
FROM docs d LEFT JOIN dots t USING (doc_id) LEFT JOIN qn ON true"""
)

DOCUMENT_FREQUENCY_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + r"""
SELECT term, count(*)::BIGINT AS df, sum(tf)::BIGINT AS cf FROM postings GROUP BY term"""
)

RELATED_TERMS_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + r""",
terms AS (SELECT term, sum(tf * tf)::DOUBLE AS square FROM postings GROUP BY term HAVING count(*) >= 5),
kept AS (SELECT doc_id, term, tf, square FROM postings JOIN terms USING (term)),
pairs AS (
    SELECT a.term, b.term AS related, sum(a.tf * b.tf) / sqrt(any_value(a.square) * any_value(b.square)) AS similarity
    FROM kept a JOIN kept b ON a.doc_id = b.doc_id AND a.term <> b.term GROUP BY a.term, b.term
)
SELECT term, row_number() OVER (PARTITION BY term ORDER BY round(similarity, 6) DESC, related)::INTEGER AS rank,
    related, similarity
FROM pairs QUALIFY rank <= 10"""
)

WORD_COUNT_PER_LINE_SQL = (
    "WITH" + _DOCS + r"""
SELECT doc_id, word, count(*)::BIGINT AS n
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM docs)
GROUP BY doc_id, word"""
)

DISTINCT_WORDS_SQL = (
    "WITH" + _DOCS + r"""
SELECT DISTINCT unnest(regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM docs"""
)

FIRST_LINES_SQL = "WITH" + _DOCS + "\nSELECT doc_id, file_name, line_no, text FROM docs WHERE doc_id < 2"

FETCH_JUDGED_LINES_SQL = (
    "WITH" + _DOCS + r"""
SELECT d.doc_id, d.file_name, d.line_no, d.text, j.n::BIGINT AS n_judgments
FROM docs d JOIN (SELECT file_name, line_no, count(*) AS n FROM judgments GROUP BY 1, 2) j
USING (file_name, line_no)"""
)

JUDGMENT_DISAGREEMENTS_SQL = r"""
SELECT request_id, file_name, line_no, count(*)::BIGINT AS n_judgments, min(grade) AS min_grade,
       max(grade) AS max_grade, arg_max(grade, (epoch_us(judged_at) * 10 + grade)) AS latest_grade
FROM judgments WHERE grade IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT grade) >= 2"""

LEMMA_DICTIONARY_REJECTS_SQL = r"""
SELECT dict_name, line_no, line FROM lemma_lines
WHERE len(regexp_extract_all(line, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) = 1"""

LEMMA_CHAINS_SQL = (
    "WITH" + _LEXICON + r"""
SELECT a.form, a.lemma, b.lemma AS next_lemma FROM lemmas a JOIN lemmas b ON a.lemma = b.form
WHERE b.lemma <> a.lemma"""
)

POPULAR_QUERIES_SQL = (
    "WITH" + _REQUESTS + r""",
keyed AS (
  SELECT request_id, mode_norm,
         CASE WHEN mode_norm = 'terms' THEN array_to_string(terms, ' ')
              ELSE array_to_string(regexp_extract_all(query_text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+'), ' ') END AS query_key
  FROM requests WHERE mode_norm IN ('terms', 'text')
),
counted AS (SELECT mode_norm, query_key, count(DISTINCT request_id)::BIGINT AS requests FROM keyed GROUP BY 1, 2)
SELECT (row_number() OVER (ORDER BY requests DESC, mode_norm, query_key))::INTEGER AS rank, mode_norm, query_key, requests
FROM counted ORDER BY rank LIMIT 100"""
)

_WORD = r"'[\p{L}\p{M}\p{N}_]+(?:[-./\x27][\p{L}\p{M}\p{N}_]+|[,:]\p{N}+){0,32}|\.\.\.|[^\t-\r\x1c-\x1f\x85\p{Z}]'"
_RUN = r"'[^\t-\r\x1c-\x1f\x85\p{Z}]+'"

TOKENIZE_LINES_SQL = (
    "WITH" + _DOCS + "\nSELECT doc_id, regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), " + _WORD + ") AS tokens FROM docs"
)

_TOKENS = (
    r""",
tok AS (
  SELECT d.doc_id, d.outlet, unnest(regexp_extract_all(lower(replace(d.text, 'İ', 'i' || chr(775))), """
    + _WORD
    + r""")) AS token FROM docs d
)"""
)

STOPWORD_SHARE_PER_LINE_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + _TOKENS + r"""
SELECT t.doc_id, count(*)::BIGINT AS tokens, count(s.word)::BIGINT AS stop_tokens, count(s.word) / count(*) AS share
FROM tok t LEFT JOIN stop_words s ON t.token = s.word GROUP BY t.doc_id"""
)

OUT_OF_DICTIONARY_TOKENS_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + _TOKENS + r"""
SELECT token, count(*)::BIGINT AS n, count(DISTINCT doc_id)::BIGINT AS docs FROM tok
WHERE regexp_matches(token, '\p{L}') AND token NOT IN (SELECT word FROM stop_words)
  AND token NOT IN (SELECT form FROM lemmas)
GROUP BY token"""
)

LEMMA_COVERAGE_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + _TOKENS + r"""
SELECT outlet, count(*)::BIGINT AS word_tokens, count(l.form)::BIGINT AS covered, count(l.form) / count(*) AS coverage
FROM tok t LEFT JOIN lemmas l ON t.token = l.form
WHERE regexp_matches(token, '\p{L}') AND token NOT IN (SELECT word FROM stop_words)
GROUP BY outlet"""
)

OUTLET_STATISTICS_SQL = (
    "WITH" + _DOCS + r""",
per_doc AS (
  SELECT outlet, file_name, status,
         len(regexp_extract_all(text, """ + _RUN + r""")) AS words,
         len(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), """ + _WORD + r""")) AS tokens
  FROM docs
)
SELECT outlet, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS documents,
       sum(words)::BIGINT AS words, sum(tokens)::BIGINT AS tokens,
       count(*) FILTER (WHERE status = 'empty')::BIGINT AS empty_docs,
       count(*) / sum(count(*)) OVER () AS share
FROM per_doc GROUP BY outlet"""
)

EXACT_DUPLICATE_LINES_SQL = (
    "WITH" + _DOCS + r""",
ok AS (SELECT doc_id, text FROM docs WHERE status = 'ok'),
groups AS (SELECT text, min(doc_id) AS group_id, count(*)::BIGINT AS group_size FROM ok GROUP BY text HAVING count(*) >= 2)
SELECT o.doc_id, g.group_id, g.group_size FROM ok o JOIN groups g USING (text)"""
)

LEMMA_DICTIONARY_CONFLICTS_SQL = (
    "WITH" + _LEXICON + r""",
entries AS (SELECT f[1] AS form, f[2] AS lemma FROM lemma_fields WHERE len(f) >= 2)
SELECT e.form, list_sort(list_distinct(list(e.lemma))) AS lemmas, count(*)::BIGINT AS n_lines, any_value(l.lemma) AS winner
FROM entries e JOIN lemmas l USING (form)
GROUP BY e.form HAVING count(DISTINCT e.lemma) >= 2"""
)

LATE_FILE_REPORT_SQL = r"""
WITH files AS (
  SELECT file_name, any_value(outlet) AS outlet, max(arrived_at) AS arrived_at, count(DISTINCT line_no)::BIGINT AS lines,
         CASE WHEN regexp_matches(split_part(file_name, '/', 3), '^\d{4}-\d{2}-\d{2}$')
              THEN try_strptime(split_part(file_name, '/', 3), '%Y-%m-%d')::DATE END AS file_date
  FROM news_lines GROUP BY file_name
)
SELECT file_name, outlet, file_date, arrived_at,
       (epoch_us(arrived_at) - epoch_us(file_date::TIMESTAMP)) / 3600000000.0 AS delay_hours, lines
FROM files WHERE file_date IS NOT NULL AND epoch_us(arrived_at) - epoch_us(file_date::TIMESTAMP) > 86400000000"""

CORPUS_QUALITY_REPORT_SQL = r"""
WITH lines AS (
  SELECT file_name, line_no, count(*) AS copies, any_value(text) AS text FROM news_lines GROUP BY 1, 2
)
SELECT file_name, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS lines, (sum(copies) - count(*))::BIGINT AS redelivered,
       count(*) FILTER (WHERE text IS NULL)::BIGINT AS null_text,
       count(*) FILTER (WHERE text IS NOT NULL AND NOT regexp_matches(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]'))::BIGINT AS blank,
       count(*) FILTER (WHERE text LIKE '%' || chr(13))::BIGINT AS trailing_cr,
       count(*) FILTER (WHERE regexp_matches(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]')
                        AND (regexp_matches(text, '^[\t\n\x0b\x0c\x1c-\x1f\x85\p{Z}]')
                             OR regexp_matches(text, '[\t\n\x0b\x0c\x1c-\x1f\x85\p{Z}]$')))::BIGINT AS padded,
       coalesce(max(length(text)), 0)::BIGINT AS max_chars,
       (min(line_no) = 0 AND max(line_no) = count(*) - 1) AS gap_free
FROM lines GROUP BY file_name"""

SEARCH_LOG_QUALITY_SQL = (
    "WITH" + _REQUESTS + r""",
per_request AS (
  SELECT request_id, count(*) AS rows, any_value(received_at) AS received_at, any_value(logged_at) AS logged_at,
         any_value(mode) AS mode, any_value(k) AS k
  FROM search_log GROUP BY request_id
)
SELECT (p.received_at AT TIME ZONE 'UTC')::DATE AS day, sum(p.rows)::BIGINT AS rows, count(*)::BIGINT AS requests,
       (sum(p.rows) - count(*))::BIGINT AS retries,
       count(*) FILTER (WHERE r.mode_norm IS NULL)::BIGINT AS bad_mode,
       count(*) FILTER (WHERE p.mode IS NOT NULL AND p.mode NOT IN ('terms', 'text'))::BIGINT AS raw_mode_unclean,
       count(*) FILTER (WHERE (r.mode_norm = 'terms' AND len(r.terms) = 0)
                         OR (r.mode_norm = 'text' AND NOT regexp_matches(r.query_text, '[^\t-\r\x1c-\x1f\x85\p{Z}]')))::BIGINT AS empty_query,
       count(*) FILTER (WHERE p.k IS NOT NULL AND (p.k < 1 OR p.k > 100))::BIGINT AS odd_k,
       count(*) FILTER (WHERE epoch_us(p.logged_at) - epoch_us(p.received_at) > 3600000000)::BIGINT AS late
FROM per_request p JOIN requests r USING (request_id) GROUP BY 1"""
)

_POSITIONS = (
    r""",
occ_pos AS (
  SELECT doc_id, unnest(range(len(toks)))::INTEGER AS pos, unnest(toks) AS token
  FROM (SELECT doc_id, regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), """
    + _WORD
    + r""") AS toks FROM docs)
),
lemmatized AS (
  SELECT o.doc_id, o.pos, o.token, coalesce(l.lemma, o.token) AS lemma, s.word IS NOT NULL AS is_stop
  FROM occ_pos o LEFT JOIN lemmas l ON o.token = l.form LEFT JOIN stop_words s ON o.token = s.word
)"""
)

LEMMATIZED_TOKEN_TABLE_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + _POSITIONS + "\nSELECT doc_id, pos, token, lemma, is_stop FROM lemmatized"
)

RUNNING_TERM_COUNT_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + _POSITIONS + r"""
SELECT doc_id, pos, lemma AS term,
       (count(*) OVER (PARTITION BY doc_id, lemma ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS n
FROM lemmatized WHERE lemma IN (SELECT term FROM vocab)"""
)

_DEFAULT_TERMS = r""",
asked AS (
  SELECT terms FROM requests WHERE mode_norm = 'terms'
  GROUP BY terms ORDER BY count(*) DESC, min(request_id) LIMIT 1
)"""

TERM_POSTINGS_LOOKUP_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + "," + _REQUESTS + _DEFAULT_TERMS + r"""
SELECT p.doc_id, d.file_name, d.line_no, p.tf
FROM postings p JOIN docs d USING (doc_id) WHERE p.term = (SELECT terms[1] FROM asked)"""
)

DENSE_DOCUMENT_VECTORS_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + "," + _REQUESTS + _DEFAULT_TERMS + r""",
dims AS (
  SELECT list_sort(list(term)) AS dims FROM (SELECT DISTINCT unnest(terms) AS term FROM asked)
  WHERE term IN (SELECT term FROM vocab)
),
dim_rows AS (SELECT unnest(dims) AS term, unnest(range(len(dims))) AS i FROM dims),
cells AS (
  SELECT d.doc_id, r.i, coalesce(p.tf, 0)::BIGINT AS tf
  FROM docs d CROSS JOIN dim_rows r LEFT JOIN postings p ON p.doc_id = d.doc_id AND p.term = r.term
),
vec AS (SELECT doc_id, list(tf ORDER BY i) AS vector FROM cells GROUP BY doc_id)
SELECT d.doc_id, coalesce(x.dims, []::VARCHAR[]) AS dims, coalesce(v.vector, []::BIGINT[]) AS vector
FROM docs d CROSS JOIN dims x LEFT JOIN vec v USING (doc_id)"""
)

_CANDIDATES = r""",
cand_terms AS (
  SELECT DISTINCT request_id, mode_norm, unnest(terms) AS term FROM requests WHERE mode_norm = 'terms'
),
cand_pieces AS (
  SELECT request_id, mode_norm, lower(replace(unnest(regexp_extract_all(query_text, """ + _RUN + r""")), 'İ', 'i' || chr(775))) AS lp
  FROM requests WHERE mode_norm = 'text'
),
candidates AS (
  SELECT * FROM cand_terms
  UNION
  SELECT p.request_id, p.mode_norm, coalesce(l.lemma, p.lp) AS term FROM cand_pieces p LEFT JOIN lemmas l ON p.lp = l.form
)"""

QUERY_TERMS_OUTSIDE_VOCABULARY_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + "," + _REQUESTS + _CANDIDATES + r"""
SELECT request_id, mode_norm, term FROM candidates WHERE term NOT IN (SELECT term FROM vocab)"""
)

ZERO_HIT_REQUESTS_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + "," + _REQUESTS + _CANDIDATES + r"""
SELECT r.request_id, r.received_at, r.mode_norm, count(c.term)::BIGINT AS n_terms
FROM requests r LEFT JOIN candidates c USING (request_id)
WHERE r.mode_norm IN ('terms', 'text') AND r.k_eff > 0
GROUP BY r.request_id, r.received_at, r.mode_norm
HAVING count(c.term) FILTER (WHERE c.term IN (SELECT term FROM vocab)) = 0"""
)

TOP_TERMS_PER_OUTLET_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + r""",
per_outlet AS (
  SELECT d.outlet, p.term, sum(p.tf)::BIGINT AS n FROM postings p JOIN docs d USING (doc_id) GROUP BY 1, 2
)
SELECT outlet, rank::INTEGER AS rank, term, n FROM (
  SELECT *, row_number() OVER (PARTITION BY outlet ORDER BY n DESC, term) AS rank FROM per_outlet
) WHERE rank <= 20"""
)

VOCABULARY_GROWTH_BY_DAY_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + r""",
dated AS (SELECT doc_id, (arrived_at AT TIME ZONE 'UTC')::DATE AS day FROM docs),
first_day AS (SELECT p.term, min(d.day) AS day FROM postings p JOIN dated d USING (doc_id) GROUP BY 1),
new_terms AS (SELECT day, count(*) AS new_terms FROM first_day GROUP BY 1),
per_day AS (SELECT day, count(*) AS documents FROM dated GROUP BY 1)
SELECT p.day, p.documents::BIGINT AS documents, coalesce(n.new_terms, 0)::BIGINT AS new_terms,
       (sum(coalesce(n.new_terms, 0)) OVER (ORDER BY p.day))::BIGINT AS cumulative_terms
FROM per_day p LEFT JOIN new_terms n USING (day)"""
)

_EDITED = r""",
valid_edits AS (
  SELECT * FROM (SELECT DISTINCT ON (edit_id) * FROM line_edits) WHERE lower(regexp_replace(action, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) IN ('replace', 'delete')
),
winning AS (
  SELECT file_name, line_no, lower(regexp_replace(action, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS act, text AS new_text FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY edited_at DESC, edit_id DESC) AS r FROM valid_edits
  ) WHERE r = 1
),
edited AS (
  SELECT d.doc_id, d.file_name, d.line_no, d.outlet, d.arrived_at,
         CASE WHEN w.act = 'replace' THEN coalesce(w.new_text, '') ELSE d.text END AS text,
         coalesce(w.act = 'replace', false) AS edited
  FROM docs d LEFT JOIN winning w USING (file_name, line_no)
  WHERE w.act IS NULL OR w.act <> 'delete'
)"""

APPLY_LINE_EDITS_SQL = (
    "WITH" + _DOCS + _EDITED + "\nSELECT doc_id, file_name, line_no, outlet, arrived_at, text, edited FROM edited"
)

INCREMENTAL_INDEX_UPDATE_SQL = (
    "WITH"
    + _DOCS.replace("docs AS (", "original AS (", 1)
    + _EDITED.replace("FROM docs d LEFT JOIN", "FROM original d LEFT JOIN")
    + ",\ndocs AS (SELECT doc_id, text FROM edited),"
    + _LEXICON
    + ","
    + _INDEX
    + "\nSELECT doc_id, term, tf, norm2 FROM postings"
)

MORE_LIKE_THIS_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + r""",
src AS (SELECT term, tf, norm2 FROM postings WHERE doc_id = 0),
dots AS (
  SELECT p.doc_id, any_value(p.norm2) AS norm2, any_value(s.norm2) AS snorm2, sum(p.tf * s.tf)::BIGINT AS dot
  FROM postings p JOIN src s USING (term) WHERE p.doc_id <> 0 GROUP BY p.doc_id
),
scored AS (SELECT doc_id, dot::DOUBLE / sqrt(norm2::DOUBLE * snorm2::DOUBLE) AS score FROM dots)
SELECT rank::BIGINT AS rank, doc_id, score FROM (
  SELECT *, row_number() OVER (ORDER BY round(score, 6) DESC, doc_id) AS rank FROM scored WHERE score > 0
) WHERE rank <= 10"""
)

MATRIX_AND_QUERY_VECTOR_EXPORT_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + "," + _REQUESTS + r""",
asked AS (
  SELECT query_text FROM requests WHERE mode_norm = 'text'
  GROUP BY query_text ORDER BY count(*) DESC, min(request_id) LIMIT 1
),
pieces AS (
  SELECT lower(replace(unnest(regexp_extract_all(query_text, """ + _RUN + r""")), 'İ', 'i' || chr(775))) AS lp FROM asked
),
qv AS (
  SELECT coalesce(l.lemma, p.lp) AS term, count(*)::BIGINT AS weight
  FROM pieces p LEFT JOIN lemmas l ON p.lp = l.form
  GROUP BY 1 HAVING coalesce(l.lemma, p.lp) IN (SELECT term FROM vocab)
)
SELECT 'doc' AS kind, doc_id, term, tf AS count FROM postings
UNION ALL
SELECT 'query' AS kind, NULL::BIGINT AS doc_id, term, weight AS count FROM qv"""
)

_JSON_LISTS = r"""
parsed AS (
  SELECT file_name, content,
         CASE WHEN json_valid(content) AND json_type(content::JSON) = 'ARRAY' THEN content::JSON END AS j
  FROM stop_json
),
elems AS (SELECT file_name, unnest(json_extract(j, '$[*]')) AS e FROM parsed WHERE j IS NOT NULL),
bad_elems AS (SELECT DISTINCT file_name FROM elems WHERE json_type(e) <> 'OBJECT'),
json_words AS (
  SELECT DISTINCT file_name, lower(replace(unnest(json_keys(e)), 'İ', 'i' || chr(775))) AS word
  FROM elems WHERE file_name NOT IN (SELECT file_name FROM bad_elems)
)"""

LOAD_STOP_LIST_JSON_SQL = "WITH" + _JSON_LISTS + "\nSELECT file_name, word FROM json_words WHERE word <> ''"

STOP_LIST_JSON_REJECTS_SQL = (
    "WITH" + _JSON_LISTS + r"""
SELECT file_name, CASE WHEN NOT json_valid(content) THEN 'not valid JSON' WHEN j IS NULL THEN 'not a JSON array'
                       ELSE 'array element is not an object' END AS reason
FROM parsed WHERE j IS NULL OR file_name IN (SELECT file_name FROM bad_elems)"""
)

STOP_LIST_COMPARISON_SQL = (
    "WITH" + _LEXICON + "," + _JSON_LISTS + r""",
b AS (SELECT DISTINCT word FROM json_words WHERE file_name = 'lexicon/stop_es.json' AND word <> '')
SELECT word, 'text_only' AS side FROM stop_words WHERE word NOT IN (SELECT word FROM b)
UNION ALL
SELECT word, 'json_only' AS side FROM b WHERE word NOT IN (SELECT word FROM stop_words)"""
)

CORPUS_QUARANTINE_SQL = r"""
SELECT file_name, line_no,
       CASE WHEN text IS NULL THEN 'null text' WHEN text = '' THEN 'empty text' ELSE 'white space only' END AS reason
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM news_lines)
WHERE NOT regexp_matches(coalesce(text, ''), '[^\t-\r\x1c-\x1f\x85\p{Z}]')"""

ORPHAN_LINE_EDITS_SQL = r"""
SELECT edit_id, file_name, line_no, edited_at, lower(regexp_replace(action, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS action, text
FROM (SELECT DISTINCT ON (edit_id) * FROM line_edits) e
WHERE lower(regexp_replace(action, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) IN ('replace', 'delete')
  AND NOT EXISTS (SELECT 1 FROM news_lines n WHERE n.file_name = e.file_name AND n.line_no = e.line_no)"""

_HITS = SEARCH_LOG_BATCH_SQL.rsplit("\nSELECT r.request_id", 1)[0] + r""",
hits AS (
  SELECT r.request_id, r.rank, r.doc_id, r.score FROM ranked r JOIN requests q USING (request_id) WHERE r.rank <= q.k_eff
)"""

OUTLET_EXPOSURE_SQL = _HITS + r"""
SELECT d.outlet, count(*)::BIGINT AS hits, count(*) FILTER (WHERE h.rank <= 3)::BIGINT AS top3,
       count(DISTINCT h.request_id)::BIGINT AS requests, count(*) / sum(count(*)) OVER () AS share
FROM hits h JOIN docs d USING (doc_id) GROUP BY d.outlet"""

SEARCH_QUALITY_EVALUATION_SQL = _HITS + r""",
grades AS (
  SELECT request_id, file_name, line_no, arg_max(grade, epoch_us(judged_at) * 10 + grade) AS grade
  FROM judgments WHERE grade IS NOT NULL GROUP BY 1, 2, 3
),
jr AS (SELECT * FROM grades WHERE request_id IN (SELECT request_id FROM requests)),
per_req AS (SELECT request_id, count(*) AS judged, count(*) FILTER (WHERE grade >= 1) AS relevant FROM jr GROUP BY 1),
ideal AS (
  SELECT request_id, sum((pow(2, grade) - 1) / log2(r + 1)) AS idcg
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY grade DESC) AS r FROM jr) WHERE r <= 10 GROUP BY 1
),
gd AS (SELECT jr.request_id, d.doc_id, jr.grade FROM jr JOIN docs d USING (file_name, line_no)),
hs AS (
  SELECT h.request_id, count(*) AS hits,
         count(*) FILTER (WHERE h.rank <= 10 AND coalesce(g.grade, 0) >= 1) AS rel10,
         sum(CASE WHEN h.rank <= 10 THEN (pow(2, coalesce(g.grade, 0)) - 1) / log2(h.rank + 1) ELSE 0 END) AS dcg
  FROM hits h LEFT JOIN gd g USING (request_id, doc_id) GROUP BY 1
)
SELECT p.request_id, p.judged::BIGINT AS judged, p.relevant::BIGINT AS relevant, coalesce(hs.hits, 0)::BIGINT AS hits,
       coalesce(hs.rel10, 0) / 10.0 AS precision_at_10,
       CASE WHEN i.idcg > 0 THEN coalesce(hs.dcg, 0) / i.idcg ELSE 0.0 END AS ndcg_at_10
FROM per_req p LEFT JOIN ideal i USING (request_id) LEFT JOIN hs USING (request_id)"""

CORPUS_WORD_TOTALS_SQL = (
    "WITH" + _DOCS + ", found AS (SELECT doc_id, unnest(regexp_extract_all(text, " + _RUN + r""")) AS word FROM docs)
SELECT (SELECT count(*) FROM docs)::BIGINT AS documents, count(*)::BIGINT AS words,
       count(DISTINCT word)::BIGINT AS distinct_words
FROM found"""
)

COLLOCATIONS_SQL = (
    "WITH" + _DOCS + r""",
split AS (SELECT regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), """ + _WORD + r""") AS t FROM docs),
placed AS (SELECT unnest(t[:-2]) AS first_word, unnest(t[2:]) AS second_word FROM split WHERE len(t) > 1),
pairs AS (
  SELECT first_word, second_word, count(*)::BIGINT AS n FROM placed
  WHERE regexp_matches(first_word, '\p{L}') AND regexp_matches(second_word, '\p{L}') GROUP BY 1, 2
),
chance AS (
  SELECT *, sum(n) OVER () AS total, sum(n) OVER (PARTITION BY first_word) AS n_first,
         sum(n) OVER (PARTITION BY second_word) AS n_second
  FROM pairs
)
SELECT first_word, second_word, n, log2(n::DOUBLE * total / (n_first::DOUBLE * n_second)) AS pmi FROM chance WHERE n >= 5"""
)

_GRADED = r""",
grades AS (
  SELECT request_id, file_name, line_no, arg_max(grade, epoch_us(judged_at) * 10 + grade) AS grade
  FROM result_judgments WHERE grade IS NOT NULL GROUP BY 1, 2, 3
),
graded AS (
  SELECT g.request_id, d.doc_id, g.grade FROM grades g JOIN docs d USING (file_name, line_no)
  JOIN requests r USING (request_id) WHERE r.mode_norm IS NOT NULL
),
idf AS (SELECT term, ln((SELECT count(*) FROM docs)::DOUBLE / count(*)) AS idf FROM postings GROUP BY term),
asked AS (
  SELECT DISTINCT request_id, unnest(terms) AS term, 1 AS weight FROM requests WHERE mode_norm = 'terms'
  UNION ALL
  SELECT request_id, coalesce(l.lemma, piece) AS term, count(*) AS weight
  FROM (SELECT request_id, unnest(regexp_extract_all(lower(replace(query_text, 'İ', 'i' || chr(775))), """ + _RUN + r""")) AS piece
        FROM requests WHERE mode_norm = 'text') p LEFT JOIN lemmas l ON l.form = p.piece
  GROUP BY 1, 2
),
q AS (SELECT * FROM asked JOIN idf USING (term) SEMI JOIN graded USING (request_id)),
qn AS (SELECT request_id, sum(weight * weight) AS qc, sum((weight * idf) ** 2) AS qi FROM q GROUP BY 1),
dn AS (SELECT doc_id, sum(tf * tf) AS dc, sum((tf * idf) ** 2) AS di FROM postings JOIN idf USING (term) GROUP BY 1),
dots AS (
  SELECT request_id, doc_id, sum(tf * weight) AS c, sum(tf * weight * idf * idf) AS i
  FROM graded JOIN q USING (request_id) JOIN postings USING (doc_id, term) GROUP BY 1, 2
),
scored AS (
  SELECT request_id, doc_id, 2.0 ** grade - 1 AS gain,
         round(CASE WHEN dc * qc > 0 THEN coalesce(c / sqrt(dc::DOUBLE * qc), 0) ELSE 0 END, 6) AS by_counts,
         round(CASE WHEN di * qi > 0 THEN coalesce(i / sqrt(di * qi), 0) ELSE 0 END, 6) AS by_idf
  FROM graded LEFT JOIN dots USING (request_id, doc_id) LEFT JOIN qn USING (request_id) LEFT JOIN dn USING (doc_id)
)"""

IDF_WEIGHTING_TRIAL_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + "," + _REQUESTS + _GRADED + r""",
placed AS (
  SELECT request_id, gain, row_number() OVER (PARTITION BY request_id ORDER BY gain DESC) AS best,
         row_number() OVER (PARTITION BY request_id ORDER BY by_counts DESC, doc_id) AS counts,
         row_number() OVER (PARTITION BY request_id ORDER BY by_idf DESC, doc_id) AS idf
  FROM scored
),
sums AS (
  SELECT request_id, count(*) AS judged, sum(gain / log2(best + 1)) FILTER (best <= 10) AS ideal,
         sum(gain / log2(counts + 1)) FILTER (counts <= 10) AS c, sum(gain / log2(idf + 1)) FILTER (idf <= 10) AS i
  FROM placed GROUP BY 1
)
SELECT request_id, judged, CASE WHEN ideal > 0 THEN c / ideal ELSE 0 END AS ndcg_counts,
       CASE WHEN ideal > 0 THEN i / ideal ELSE 0 END AS ndcg_idf
FROM sums"""
)

TEXT_ORIGINALITY_SQL = (
    "WITH" + _DOCS + r""",
words AS (
  SELECT doc_id, arrived_at, regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), """
    + _WORD
    + r""") AS w FROM docs
),
runs AS (
  SELECT doc_id, arrived_at, unnest([array_to_string(w[i:i + 7], ' ') for i in range(1, len(w) - 6)]) AS run
  FROM words WHERE len(w) >= 8
),
sourced AS (
  SELECT doc_id, first_value(doc_id) OVER (PARTITION BY run ORDER BY arrived_at, doc_id) AS source FROM runs
),
counted AS (SELECT doc_id, source, count(*) AS n FROM sourced GROUP BY ALL),
best AS (
  SELECT doc_id, source AS source_doc FROM counted WHERE source <> doc_id
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, source) = 1
)
SELECT doc_id, sum(n)::BIGINT AS passages, coalesce(sum(n) FILTER (source <> counted.doc_id), 0)::BIGINT AS reused,
       coalesce(sum(n) FILTER (source <> counted.doc_id), 0) / sum(n) AS share, any_value(source_doc) AS source_doc
FROM counted LEFT JOIN best USING (doc_id) GROUP BY doc_id"""
)

LEMMA_SUGGESTIONS_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + _TOKENS + r""",
unknown AS (
  SELECT token, count(*)::BIGINT AS n FROM tok
  WHERE regexp_matches(token, '\p{L}') AND token NOT IN (SELECT word FROM stop_words)
    AND token NOT IN (SELECT form FROM lemmas) AND token NOT IN (SELECT lemma FROM lemmas)
  GROUP BY token
),
cut AS (
  SELECT form, lemma, list_max([i for i in range(1, least(len(form), len(lemma)) + 1) if form[:i] = lemma[:i]]) AS shared
  FROM lemmas WHERE form <> lemma AND form[1] = lemma[1]
),
rules AS (SELECT form[shared + 1:] AS form_end, lemma[shared + 1:] AS lemma_end, count(*)::BIGINT AS support FROM cut GROUP BY 1, 2),
split AS (SELECT token, n, unnest(range(1, len(token) + 1)) AS kept FROM unknown),
made AS (
  SELECT token, n, token[:kept] || lemma_end AS suggestion, support
  FROM split JOIN rules ON token[kept + 1:] = form_end
)
SELECT token, n, suggestion, support FROM made WHERE suggestion IN (SELECT lemma FROM lemmas)
QUALIFY row_number() OVER (PARTITION BY token ORDER BY support DESC, suggestion) = 1"""
)

TRENDING_TERMS_SQL = (
    "WITH" + _DOCS + "," + _LEXICON + "," + _INDEX + r""",
dated AS (SELECT doc_id, (arrived_at AT TIME ZONE 'UTC')::DATE AS day FROM docs),
days AS (SELECT day, count(*) AS n FROM dated GROUP BY day),
spans AS (SELECT d.day, d.n, sum(e.n) AS m FROM days d JOIN days e ON e.day BETWEEN d.day - 28 AND d.day - 1 GROUP BY d.day, d.n),
used AS (SELECT day, term, count(*) AS docs FROM postings JOIN dated USING (doc_id) GROUP BY day, term),
compared AS (
  SELECT u.day, u.term, u.docs, coalesce(sum(e.docs), 0) AS docs_before
  FROM used u LEFT JOIN used e ON e.term = u.term AND e.day BETWEEN u.day - 28 AND u.day - 1
  WHERE u.docs >= 3 GROUP BY u.day, u.term, u.docs
),
shares AS (
  SELECT *, docs / n AS now, docs_before / m AS earlier, (docs + docs_before) / (n + m) AS p FROM compared JOIN spans USING (day)
),
scored AS (SELECT *, (now - earlier) / sqrt(p * (1 - p) * (1 / n + 1 / m)) AS score FROM shares WHERE now > earlier)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY round(score, 6) DESC, term)::INTEGER AS rank, term,
       docs::BIGINT AS docs, docs_before::BIGINT AS docs_before, score
FROM scored QUALIFY rank <= 10"""
)

NEXT_QUERIES_SQL = (
    "WITH" + _REQUESTS + r""",
sessions AS (SELECT DISTINCT request_id, session_id FROM search_log),
asked AS (
  SELECT request_id, received_at, session_id,
         array_to_string(regexp_extract_all(lower(replace(CASE mode_norm WHEN 'terms' THEN array_to_string(terms, ' ') ELSE query_text END,
           'İ', 'i' || chr(775))), '[^\t-\r\x1c-\x1f\x85\p{Z}]+'), ' ') AS query
  FROM requests JOIN sessions USING (request_id) WHERE mode_norm IS NOT NULL
),
steps AS (
  SELECT session_id, query, lead(query) OVER (PARTITION BY session_id ORDER BY received_at, request_id) AS next_query
  FROM asked WHERE query <> ''
),
counted AS (SELECT query, next_query, count(DISTINCT session_id)::BIGINT AS sessions FROM steps WHERE query <> next_query GROUP BY 1, 2)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY sessions DESC, next_query)::INTEGER AS rank, next_query, sessions
FROM counted QUALIFY rank <= 5"""
)

LINE_HISTORY_SQL = (
    "WITH" + _DOCS + _EDITED + r""",
changes AS (
  SELECT doc_id, arrived_at AS since, NULL::TIMESTAMPTZ AS edited_at, NULL::BIGINT AS edit_id, 'deliver' AS act, text FROM docs
  UNION ALL
  SELECT doc_id, greatest(edited_at, arrived_at), edited_at, edit_id, CASE WHEN e.action ILIKE '%delete%' THEN 'delete' ELSE 'replace' END,
         coalesce(e.text, '')
  FROM valid_edits e JOIN docs USING (file_name, line_no)
),
counting AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY doc_id, since ORDER BY edit_id IS NULL, edited_at DESC NULLS LAST, edit_id DESC) = 1
),
ended AS (SELECT *, lead(since) OVER (PARTITION BY doc_id ORDER BY since) AS valid_to FROM counting)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY since)::INTEGER AS version, text, since AS valid_from, valid_to, edit_id
FROM ended WHERE act <> 'delete'"""
)
