"""Simple DuckDB SQL reference implementations of selected reports. The Spark jobs are tested against them."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    )
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = a
    JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, max(text) FROM benchmark WHERE item_id IS NOT NULL GROUP BY item_id
), occurrences AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(tf) OVER (PARTITION BY id) AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM occurrences
    WHERE NOT is_item
    GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), impacts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT AS w,
        50 + (50 * n * n_documents) // n_terms AS m, w * ((1000000000 * tf) // (1000 * tf + 20 * m)) AS impact
    FROM postings, corpus
), scores AS (
    SELECT id AS item_id, doc_id, sum(impact)::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM occurrences WHERE is_item) JOIN impacts USING (term)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
"""

BENCHMARK_LIKE_SAMPLE_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS text_no, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark)
), runs AS (
    SELECT doc_id, word AS one, one || ' ' || lead(word) OVER later AS two,
        two || ' ' || lead(word, 2) OVER later AS three
    FROM (SELECT text_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW later AS (PARTITION BY text_no ORDER BY place)
), features AS (
    FROM (SELECT doc_id, unnest([one, two, three]) AS feature FROM runs) WHERE feature IS NOT NULL
), remainders(byte, n_bits, remainder) AS (
    -- DuckDB has no CRC-32. The constant is its polynomial, 0xEDB88320.
    SELECT range, 0, range FROM range(256)
    UNION ALL
    SELECT byte, n_bits + 1, xor(remainder >> 1, (remainder & 1) * 3988292384) FROM remainders WHERE n_bits < 8
), checksums(feature, rest, crc) AS (
    SELECT DISTINCT feature, hex(encode(feature)), 4294967295 FROM features
    UNION ALL
    SELECT feature, rest[3:], xor(crc >> 8, remainder)
    FROM (FROM checksums WHERE rest != '')
    JOIN remainders ON n_bits = 8 AND byte = xor(crc, ('0x' || rest[:2])::INT) & 255
), hashed AS (
    SELECT doc_id, xor(crc, 4294967295) % 10000 AS bucket FROM features JOIN checksums USING (feature) WHERE rest = ''
), gains AS (
    SELECT bucket, count(doc_id) AS s, count(*) - s AS t,
        floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM hashed
    GROUP BY bucket
), scores AS (
    SELECT doc_id, is_long, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        ('0x' || sha256('42:' || doc_id)[:8])::BIGINT AS h,
        weight + floor(-1000 * ln(-ln((h + 0.5) / 2 ** 32)))::BIGINT AS score
    FROM (SELECT doc_id, coalesce(len(words), 0) >= 20 AS is_long FROM texts WHERE doc_id IS NOT NULL)
    LEFT JOIN (hashed JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id, is_long
), places AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores
    WHERE is_long
    QUALIFY rank <= 5 * count(*) OVER () // 100
)
SELECT doc_id, n_features, weight, score, rank, coalesce(len(words), 0) AS n_words
FROM scores JOIN texts USING (doc_id) LEFT JOIN places USING (doc_id)
"""
