WITH raw AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines),
-- include parsed_lines
,
readings AS (
    SELECT ds, date_text, order_date AS iso,
           CASE WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4}') AND date_text NOT LIKE '%0000'
                THEN try_strptime(date_text, '%m/%d/%Y')::DATE END AS month_first,
           CASE WHEN regexp_full_match(date_text, '\d\d\.\d\d\.\d{4}') AND date_text NOT LIKE '%0000'
                THEN try_strptime(date_text, '%d.%m.%Y')::DATE END AS day_first
    FROM parsed
)
SELECT ds,
       CASE
           WHEN date_text IS NULL THEN 'missing'
           WHEN iso IS NOT NULL THEN 'iso'
           WHEN month_first IS NOT NULL THEN 'month_first'
           WHEN day_first IS NOT NULL THEN 'day_first'
           ELSE 'unreadable'
       END AS form,
       coalesce(iso, month_first, day_first) AS order_date,
       count(*) AS lines
FROM readings
GROUP BY ALL
