SELECT "year",
       json_object('hours', CAST(floor(gap / 3600000000) AS BIGINT),
                   'minutes', CAST(floor((gap % 3600000000) / 60000000) AS BIGINT),
                   'seconds', CAST((gap % 60000000) AS DECIMAL(18,0)) / 1000000) AS actual_time_taken
FROM (
    SELECT "year", CAST(ROUND(CAST(MAX(secs) - MIN(secs) AS DECIMAL(38,0)) * 1000000 / (COUNT(*) - 1), 0) AS BIGINT) AS gap
    FROM (
        SELECT "year", epoch(try_strptime("year" || '-' || "month" || '-' || "day" || ' ' || "timestamp", '%Y-%m-%d %H:%M:%S')) AS secs
        FROM dates_final
        WHERE regexp_full_match("timestamp", '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
          AND regexp_full_match("year" || '-' || "month" || '-' || "day", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    ) WHERE secs IS NOT NULL
    GROUP BY "year" HAVING COUNT(*) >= 2
)
ORDER BY gap DESC, "year" ASC
