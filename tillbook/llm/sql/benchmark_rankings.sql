WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', item_id, text FROM benchmark
),
terms AS (
    SELECT side, id, number, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT *, row_number() OVER () AS number FROM texts)
),
counts AS MATERIALIZED (
    SELECT side, id, number, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY number) AS length
    FROM terms
    GROUP BY side, id, number, term
),
postings AS (SELECT * FROM counts WHERE side = 'document'),
corpus AS (SELECT count(DISTINCT number) AS n, sum(tf) AS total FROM postings),
weights AS (
    SELECT term, floor(1000 * ln((2 * n + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus
    GROUP BY term, n
),
scores AS (
    SELECT item.number AS item, item.id AS item_id, doc.id AS doc_id,
           sum(item.tf * weight * (1000000000 * doc.tf // (1000 * doc.tf + 8 * (25 + 75 * doc.length * n // total))))
               ::BIGINT AS score
    FROM counts AS item JOIN weights USING (term) JOIN postings AS doc USING (term), corpus
    WHERE item.side = 'item'
    GROUP BY item.number, item.id, doc.number, doc.id
)
SELECT item_id, (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
