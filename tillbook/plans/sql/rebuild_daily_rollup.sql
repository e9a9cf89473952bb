WITH
-- include daily_rollup
SELECT * FROM daily
