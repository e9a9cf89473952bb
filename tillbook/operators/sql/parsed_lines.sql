-- Reads `raw` (ten text fields, ds, delivered_at). Equal lines have equal `line` values.
marked AS (
    SELECT ds, delivered_at, raw AS as_sent,
           ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
            'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS tokens
    FROM raw
),
texts AS (
    SELECT *,
           list_transform(
               [as_sent.order_id, as_sent.order_date, as_sent.customer_id, as_sent.customer_name, as_sent.region,
                as_sent.category, as_sent.product, as_sent.quantity, as_sent.unit_price, as_sent.discount],
               lambda text: CASE WHEN NOT list_contains(tokens, text) THEN text END
           ) AS f
    FROM marked
),
numbers AS (
    SELECT *,
           list_transform(
               f[8:10],
               lambda text: CASE
                   WHEN regexp_full_match(text, '[ \t-\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t-\r]*')
                        AND isfinite(try_cast(text AS DOUBLE))
                   THEN try_cast(text AS DOUBLE) + 0
               END
           ) AS n
    FROM texts
),
parsed AS (
    SELECT ds, delivered_at, as_sent, f AS fields,
           f[1] AS order_id, f[2] AS date_text, f[3] AS customer_text, f[4] AS customer_name,
           f[5] AS region, f[6] AS category, f[7] AS product,
           n[1] AS quantity, n[2] AS unit_price, n[3] AS discount,
           CASE WHEN regexp_full_match(f[2], '(?s)\d{4}-\d\d-\d\d([ T].*)?') AND f[2] NOT LIKE '0000%'
                THEN try_cast(left(f[2], 10) AS DATE) END AS order_date,
           CASE WHEN regexp_full_match(f[3], '\d{1,18}(\.0)?')
                THEN try_cast(split_part(f[3], '.', 1) AS BIGINT) END AS customer_id,
           f[1:7] || [coalesce(n[1]::VARCHAR, '?' || f[8]), coalesce(n[2]::VARCHAR, '?' || f[9]),
                      coalesce(n[3]::VARCHAR, '?' || f[10])] AS line
    FROM numbers
)
