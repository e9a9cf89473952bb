WITH raw AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines),
-- include judged_lines
SELECT ds,
       (SELECT count(*) FROM raw WHERE raw.ds = once.ds) AS raw_lines,
       (SELECT count(*) FROM raw WHERE raw.ds = once.ds) - count(*) AS repeats,
       count(*) FILTER (reason = 'no_price') AS no_price,
       count(*) FILTER (reason = 'bad_quantity') AS bad_quantity,
       count(*) FILTER (reason = 'undated') AS undated,
       count(*) FILTER (reason = 'too_large') AS too_large,
       count(*) FILTER (reason = 'other_day') AS other_day,
       count(*) FILTER (reason IS NULL) AS loadable,
       count(*) FILTER (reason IS NULL AND region IS NULL) AS region_filled,
       count(*) FILTER (reason IS NULL AND discount IS NULL) AS discount_filled
FROM once
GROUP BY ds
