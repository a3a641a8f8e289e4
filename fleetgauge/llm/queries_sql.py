"""DuckDB SQL equivalents of the corpus reports that can be expressed in SQL."""

EXACT_COPIES = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept, text_sha256
FROM digests
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

BENCHMARK_LIKE_DRAW = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, is_target, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark)
), features AS (
    SELECT row_no, is_target, hex(encode(unnest(words))) AS digits FROM texts
), checksums AS (
    -- CRC-32, one bit at a time. 3988292384 is its reflected polynomial.
    SELECT digits, xor(4294967295, list_reduce(
        list_transform(range(4 * length(digits)),
                       lambda i: CASE WHEN i % 8 = 0 THEN ('0x' || substr(digits, i // 4 + 1, 2))::BIGINT ELSE 0 END),
        lambda crc, octet: xor(xor(crc, octet) >> 1, (xor(crc, octet) & 1) * 3988292384), 4294967295)) % 10000 AS bucket
    FROM (SELECT DISTINCT digits FROM features)
), counts AS (
    SELECT bucket, count(*) FILTER (NOT is_target) AS s, count(*) FILTER (is_target) AS t
    FROM features JOIN checksums USING (digits) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1)::DOUBLE * (sum(s) OVER () + 10000)
                                   / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM counts
), weights AS (
    SELECT row_no, floor(sum(gain) / count(*))::BIGINT AS weight
    FROM features JOIN checksums USING (digits) JOIN gains USING (bucket) GROUP BY row_no
), scored AS (
    SELECT doc_id, len(words) AS n_features, coalesce(weight, 0) AS weight, coalesce(weight, 0) + floor(-1000 * ln(-ln(
        (('0x' || left(sha256(concat('2024:', doc_id)), 8))::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT AS score
    FROM texts LEFT JOIN weights USING (row_no) WHERE NOT is_target
)
SELECT *, CASE WHEN n_features >= 20
                        AND row_number() OVER best <= 10 * count(*) FILTER (n_features >= 20) OVER () // 100
               THEN row_number() OVER best END AS rank
FROM scored
WINDOW best AS (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id NULLS LAST)
"""
