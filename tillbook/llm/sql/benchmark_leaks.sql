WITH item_terms AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS terms FROM benchmark
),
item_shingles AS (
    SELECT DISTINCT item_id, terms, least(len(terms), 5) AS width, array_to_string(terms[i:i + 4], ' ') AS shingle
    FROM item_terms, unnest(range(1, greatest(len(terms) - 4, 1) + 1)) AS starts(i)
    WHERE len(terms) >= 1
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, terms) AS item_shingles FROM item_shingles
),
document_terms AS (
    SELECT doc_id, width, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS terms
    FROM documents, (SELECT DISTINCT width FROM item_shingles)
),
document_shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, len(terms) - width + 2),
                                 lambda i: array_to_string(terms[i:i + width - 1], ' '))) AS shingle
    FROM document_terms
)
SELECT DISTINCT doc_id, item_id, item_shingles, count(*) AS shared_shingles, count(*) / item_shingles AS containment
FROM document_shingles JOIN sized USING (shingle)
GROUP BY doc_id, item_id, terms, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
