SELECT "year", date_uuid, "timestamp",
       CAST(LEAD(secs) OVER (PARTITION BY "year" ORDER BY secs ASC NULLS LAST, date_uuid) - secs AS BIGINT) AS gap_seconds
FROM (
    SELECT *, CASE WHEN regexp_full_match("timestamp", '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                   THEN CAST(split_part("timestamp", ':', 1) AS BIGINT) * 3600
                      + CAST(split_part("timestamp", ':', 2) AS BIGINT) * 60
                      + CAST(split_part("timestamp", ':', 3) AS BIGINT) END AS secs
    FROM dates_final
)
