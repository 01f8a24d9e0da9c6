-- Account days of the 90-day lookback window with no landed report file,
-- stated in DuckDB SQL over ad_reports.  The run day is the day after the
-- newest landed report day; a file's day is the last ':'-field of its path.
WITH landed AS (
    SELECT DISTINCT accountid, try_strptime(split_part(sourcefile, ':', -1), '%Y-%m-%d')::DATE AS day
    FROM ad_reports
),
run AS (
    SELECT max(day) + 1 AS run_day FROM landed
),
grid AS (
    SELECT a.accountid, CAST(g.d AS DATE) AS day
    FROM (SELECT DISTINCT accountid FROM ad_reports) a
    CROSS JOIN run
    CROSS JOIN LATERAL generate_series(run.run_day - 90, run.run_day - 1, INTERVAL 1 DAY) AS g(d)
)
SELECT accountid, day FROM grid
EXCEPT
SELECT accountid, day FROM landed
