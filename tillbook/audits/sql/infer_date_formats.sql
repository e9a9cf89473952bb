WITH cut AS (
    SELECT ds, delivered_at, regexp_extract(order_date, '^[^ T]*') AS text, count(*) AS lines
    FROM (SELECT ds, NULL::TIMESTAMP AS delivered_at, order_date FROM raw_order_lines
          UNION ALL
          SELECT ds, delivered_at, order_date FROM resent_order_lines)
    GROUP BY ALL
),
split AS (
    SELECT *, regexp_extract_all(text, '[0-9]+') AS runs,
           CASE WHEN regexp_full_match(text, '[0-9]+(-[0-9]+-|/[0-9]+/|\.[0-9]+\.)[0-9]+')
                THEN regexp_extract(text, '[-/.]') ELSE 'none' END AS separator
    FROM cut
),
dated AS (
    SELECT ds, delivered_at, separator, text, lines, reading, precedence,
           CASE WHEN separator <> 'none' AND len(runs[y]) = 4 AND runs[y] <> '0000' AND len(runs[m]) <= 2 AND len(runs[d]) <= 2
                THEN try_cast(runs[y] || '-' || runs[m] || '-' || runs[d] AS DATE) END AS day
    FROM split, (VALUES ('YMD', 1, 1, 2, 3), ('MDY', 2, 3, 1, 2), ('DMY', 3, 3, 2, 1)) AS readings(reading, precedence, y, m, d)
),
scored AS (
    SELECT ds, delivered_at, separator, reading, precedence, sum(lines)::BIGINT AS lines,
           coalesce(sum(lines) FILTER (day IS NOT NULL), 0)::BIGINT AS dated,
           coalesce(sum(lines) FILTER (day = ds), 0)::BIGINT AS on_day,
           min(day) AS first_date, max(day) AS last_date,
           string_agg(coalesce(day::VARCHAR, '?'), ' ' ORDER BY text) AS all_days
    FROM dated
    GROUP BY ds, delivered_at, separator, reading, precedence
)
SELECT ds, delivered_at, separator, CASE WHEN dated > 0 THEN reading END AS reading, lines, dated, on_day, first_date, last_date,
       count(DISTINCT all_days) OVER (PARTITION BY ds, delivered_at, separator, dated, on_day) > 1 AS ambiguous
FROM scored
QUALIFY row_number() OVER (PARTITION BY ds, delivered_at, separator ORDER BY dated DESC, on_day DESC, precedence) = 1
