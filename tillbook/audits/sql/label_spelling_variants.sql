WITH labels AS (
    SELECT field, label, count(*) AS orders, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
    FROM (SELECT unnest(['region', 'category']) AS field, unnest([region, category]) AS label, revenue FROM fact_sales)
    WHERE label IS NOT NULL
    GROUP BY field, label
)
SELECT field, label,
       first(label) OVER (
           PARTITION BY field, nfc_normalize(lower(trim(regexp_replace(label, '[\s\p{Z}]+', ' ', 'g'))))
           ORDER BY orders DESC, label
       ) AS usual_label,
       orders, revenue
FROM labels
QUALIFY label <> usual_label
