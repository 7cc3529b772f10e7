SELECT 'stores_per_country' AS report, (SELECT COUNT(*) FROM (
{{stores_per_country}}
)) AS row_count
UNION ALL
SELECT 'busiest_localities' AS report, (SELECT COUNT(*) FROM (
{{busiest_localities}}
)) AS row_count
UNION ALL
SELECT 'top_sales_months' AS report, (SELECT COUNT(*) FROM (
{{top_sales_months}}
)) AS row_count
UNION ALL
SELECT 'sales_by_channel' AS report, (SELECT COUNT(*) FROM (
{{sales_by_channel}}
)) AS row_count
UNION ALL
SELECT 'sales_share_by_store_type' AS report, (SELECT COUNT(*) FROM (
{{sales_share_by_store_type}}
)) AS row_count
UNION ALL
SELECT 'top_sales_year_months' AS report, (SELECT COUNT(*) FROM (
{{top_sales_year_months}}
)) AS row_count
UNION ALL
SELECT 'staff_per_country' AS report, (SELECT COUNT(*) FROM (
{{staff_per_country}}
)) AS row_count
UNION ALL
SELECT 'country_sales_by_store_type' AS report, (SELECT COUNT(*) FROM (
{{country_sales_by_store_type}}
)) AS row_count
UNION ALL
SELECT 'mean_sale_gap' AS report, (SELECT COUNT(*) FROM (
{{mean_sale_gap}}
)) AS row_count
UNION ALL
SELECT 'sale_cadence' AS report, (SELECT COUNT(*) FROM (
{{sale_cadence}}
)) AS row_count
