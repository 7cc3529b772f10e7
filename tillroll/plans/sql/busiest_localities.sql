SELECT locality, COUNT(*) AS total_no_stores FROM stores_final GROUP BY locality
HAVING COUNT(*) >= 10 ORDER BY total_no_stores DESC, locality ASC NULLS LAST
