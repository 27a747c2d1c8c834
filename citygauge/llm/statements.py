"""DuckDB reference SQL for selected queries, used as concise specs and independent checks."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
                                   lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

UNIGRAM_LIKELIHOODS = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append({_WORDS}, ' ')) AS token FROM documents
), counts AS (
    SELECT token, count(*) AS n FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token
), totals AS (
    SELECT sum(n)::BIGINT AS train_tokens, (sum(n) + 0.5 * (count(*) + 1))::DOUBLE AS total
    FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 0.5) / total)) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

# Expects a word_counts table with columns (word, n).
SPELLING_VARIANTS = """
WITH RECURSIVE words AS (
    SELECT word, n FROM word_counts WHERE length(word) >= 5 AND n >= 3
), shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), pairs(word, near) AS (
    SELECT a.word, b.word FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.word != b.word
    UNION SELECT a.word, b.word FROM shortened a JOIN words b ON a.rest = b.word
    UNION SELECT b.word, a.word FROM shortened a JOIN words b ON a.rest = b.word
), best AS (
    SELECT pairs.word, count(*) AS n_near, max(n) AS near_n,
           first(near ORDER BY n DESC, near) AS near
    FROM pairs JOIN words ON near = words.word GROUP BY ALL
), formed AS (
    SELECT word, if(near_n >= 2 * n, near, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(near_n >= 2 * n, near_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
), rooted(word, root) AS (
    SELECT word, word FROM formed WHERE form IS NULL
    UNION ALL
    SELECT formed.word, root FROM formed JOIN rooted ON form = rooted.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
"""

SOURCE_DIVERGENCES = r"""
WITH texts AS (
    SELECT row_number() OVER () AS nth, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), used AS (
    SELECT nth, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS in_lang FROM used GROUP BY ALL HAVING count(DISTINCT nth) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, in_lang, count(nth) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN used USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000 * (n::HUGEINT + 2) // sum(n + 2) OVER own AS p,
           1 + 1000000000 * (in_lang::HUGEINT + 2) // sum(in_lang + 2) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS f
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), findings AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(f, 0)::BIGINT AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN sums ON sums.lang = a.lang AND sums.source = a.source AND sums.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT
    FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 10
"""
