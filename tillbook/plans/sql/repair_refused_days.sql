WITH raw AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines),
-- include judged_lines
,
reread AS (
    SELECT *, coalesce(
               order_date,
               CASE WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4}') AND date_text NOT LIKE '%0000'
                    THEN try_strptime(date_text, '%m/%d/%Y')::DATE END,
               CASE WHEN regexp_full_match(date_text, '\d\d\.\d\d\.\d{4}') AND date_text NOT LIKE '%0000'
                    THEN try_strptime(date_text, '%d.%m.%Y')::DATE END) AS day
    FROM once
    WHERE unit_price IS NOT NULL AND quantity > 0
          AND ds IN (SELECT ds FROM once WHERE reason IN ('undated', 'too_large'))
),
repaired AS (
    SELECT *, CASE
                  WHEN day IS NULL THEN 'undated'
                  WHEN stored_quantity IS NULL OR stored_price IS NULL OR stored_discount IS NULL
                       OR stored_revenue IS NULL THEN 'too_large'
                  WHEN day <> ds THEN 'other_day'
                  ELSE 'loaded'
              END AS outcome
    FROM reread
),
counted AS (
    SELECT ds, count(*) FILTER (outcome = 'undated') AS undated, count(*) FILTER (outcome = 'too_large') AS too_large,
           count(*) FILTER (outcome = 'other_day') AS other_day, count(*) FILTER (outcome = 'loaded') AS loaded,
           count(*) FILTER (outcome = 'loaded' AND order_date IS NULL) AS recovered
    FROM repaired
    GROUP BY ds
),
afterwards AS (
    SELECT ds, stored_quantity AS quantity, stored_revenue AS revenue FROM repaired WHERE outcome = 'loaded'
    UNION ALL
    SELECT order_date, quantity, revenue FROM fact_sales WHERE order_date IN (SELECT ds FROM counted WHERE loaded = 0)
)
SELECT counted.*, count(afterwards.ds) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
FROM counted LEFT JOIN afterwards ON counted.ds = afterwards.ds
GROUP BY ALL
