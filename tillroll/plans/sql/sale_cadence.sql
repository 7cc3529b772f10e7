SELECT "year",
       '"hours": ' || (31536000 // n) // 3600 || ', "minutes": ' || ((31536000 // n) % 3600) // 60
           || ', "seconds": ' || (31536000 // n) % 60 AS actual_time_taken,
       CAST(31536000 // n AS BIGINT) AS average_seconds
FROM (SELECT "year", COUNT(*) AS n FROM dates_final WHERE "year" NOT IN ('1992', '2022') GROUP BY "year")
ORDER BY average_seconds DESC, "year" ASC
LIMIT 5
