"""DuckDB reference SQL for the ``queries`` that can be expressed in SQL. Tests compare the two implementations."""

EXACT_DUPLICATES = """
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

COLLOCATIONS = r"""
WITH pieces AS (
    SELECT
        coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
    FROM documents
), starts AS (
    SELECT lang, words, generate_subscripts(words, 1) AS place
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), totals AS (
    SELECT lang, count(*) AS n FROM starts GROUP BY lang
), frequent AS (
    SELECT lang, words[place : place + size - 1] AS words, count(*) AS a
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM starts)
    WHERE place + size - 1 <= len(words)
    GROUP BY ALL HAVING a >= 30
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM frequent
), scored AS (
    SELECT cuts.*, head.a AS l, rest.a AS r, (2000000::HUGEINT * cuts.a // (head.a + rest.a))::BIGINT AS score
    FROM cuts
    JOIN frequent head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequent rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
), parts AS (
    SELECT lang, words[k : k + size - 1] AS words, a
    FROM (SELECT *, unnest(range(2, len(words))) AS size FROM cuts)
), ranked AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM scored ANTI JOIN parts
        ON parts.lang = scored.lang AND parts.words = scored.words AND 100 * parts.a >= 80 * scored.a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM ranked JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
