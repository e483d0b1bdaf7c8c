"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
), components AS (
    SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components USING (doc_id)
"""

WORD_OCCURRENCES_SQL = """
SELECT doc_id,
       unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-zÀ-ÿ]+')) AS word
FROM documents
"""

# Requires an ``occurrences`` table. DuckDB's edit distance counts bytes rather than characters, so substitutions,
# deletions and insertions are matched explicitly.
VARIANT_GROUPS_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), shortened AS (
    SELECT word, place, left(word, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
), deletions AS (
    SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM deletions
    UNION SELECT rest, word FROM deletions
), neighbours AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM near JOIN words ON words.word = other GROUP BY near.word
), formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 2 * n, best, NULL) AS form, if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN neighbours USING (word)
), rooted(word, root) AS (
    SELECT word, word FROM formed WHERE form IS NULL
    UNION ALL
    SELECT formed.word, root FROM formed JOIN rooted ON form = rooted.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
"""

SPELLING_GROUPS_SQL = (
    f"WITH occurrences AS ({WORD_OCCURRENCES_SQL}) FROM ({VARIANT_GROUPS_SQL})"
)

# Computes each document's ``fingerprint``: the Merkle root hash, which depends on every node in the tree.
MERKLE_ROOTS_SQL = r"""
WITH paragraph_texts AS (
    SELECT doc_id, unnest(pieces) AS text, generate_subscripts(pieces, 1) AS paragraph
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\n]+[[:space:]]*|[[:space:]]+') AS pieces FROM documents)
), paragraphs AS (
    SELECT doc_id, paragraph, regexp_matches(text, '^#{1,6} ') AS is_heading,
           regexp_extract_all(text, '(?s).+?(?:[.!?][[:space:]]+|[。！？][[:space:]]*|\z)') AS sentences,
           sha256('paragraph:' || array_to_string([sha256('sentence:' || one) FOR one IN sentences], '')) AS digest
    FROM paragraph_texts
), placed AS (
    SELECT doc_id, paragraph, digest,
           count_if(is_heading OR digest < '4') OVER (PARTITION BY doc_id ORDER BY paragraph) AS section
    FROM paragraphs
), sections AS (
    SELECT doc_id, section, sha256('section:' || string_agg(digest, '' ORDER BY paragraph)) AS digest
    FROM placed GROUP BY doc_id, section
)
SELECT doc_id, sha256('document:' || coalesce(string_agg(digest, '' ORDER BY section), '')) AS fingerprint
FROM documents LEFT JOIN sections USING (doc_id) GROUP BY doc_id
"""
