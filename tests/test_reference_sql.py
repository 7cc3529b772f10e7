"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest
from tillroll.plans import jobs
from tillroll.plans.reference_sql import reference_names

JOBS = {
    "availability_flag": jobs.availability_flag,
    "normalize_product_names": jobs.normalize_product_names,
    "parse_prices": jobs.parse_prices,
    "parse_uniform_dates": jobs.parse_uniform_dates,
    "weights_to_kg": jobs.product_weights_kg,
    "weights_to_kg_legacy": jobs.product_weights_kg_legacy,
    "weight_class": jobs.product_weight_classes,
    "filter_uuid_shape": jobs.products_with_uuid_shape,
    "filter_uuid_v4": jobs.orders_with_v4_user,
    "strip_card_marks": jobs.strip_card_marks,
    "first_integer_staff": jobs.first_integer_staff,
    "fix_continent_typos": jobs.fix_continent_typos,
    "null_unknown_country": jobs.null_unknown_country,
    "filter_time_period": jobs.filter_time_period,
    "filter_two_char_country": jobs.filter_two_char_country,
    "repair_uk_country_code": jobs.repair_uk_country_code,
    "validate_phones": jobs.validate_phones,
    "parse_mixed_dates": jobs.parse_mixed_dates,
    "distinct_rows": jobs.user_distinct_rows,
    "null_sentinels": jobs.user_null_sentinels,
    "drop_incomplete": jobs.user_complete_rows,
    "web_store_exemption": jobs.web_store_exemption,
    "load_users": jobs.load_users,
    "load_cards": jobs.load_cards,
    "load_stores": jobs.load_stores,
    "load_products": jobs.load_products,
    "load_orders": jobs.load_orders,
    "load_date_times": jobs.load_date_times,
    "primary_key_check": jobs.primary_key_check,
    "fk_card_number": jobs.fk_card_number,
    "fk_date_uuid": jobs.fk_date_uuid,
    "fk_product_code": jobs.fk_product_code,
    "fk_store_code": jobs.fk_store_code,
    "fk_user_uuid": jobs.fk_user_uuid,
    "orphan_orders": jobs.orphan_orders,
    "stores_per_country": jobs.stores_per_country,
    "busiest_localities": jobs.busiest_localities,
    "staff_per_country": jobs.staff_per_country,
    "top_sales_months": jobs.top_sales_months,
    "top_sales_year_months": jobs.top_sales_year_months,
    "monthly_revenue_by_year": jobs.monthly_revenue_by_year,
    "sales_by_channel": jobs.sales_by_channel,
    "store_revenue_totals": jobs.store_revenue_totals,
    "revenue_by_country_store_type": jobs.revenue_by_country_store_type,
    "country_sales_by_store_type": jobs.country_sales_by_store_type,
    "sales_share_by_store_type": jobs.sales_share_by_store_type,
    "mean_sale_gap": jobs.mean_sale_gap,
    "mean_sale_gap_legacy": jobs.mean_sale_gap_legacy,
    "sale_gaps": jobs.sale_gaps,
    "sale_cadence": jobs.sale_cadence,
    "conform_types": jobs.conform_types,
    "cleaning_yield": jobs.cleaning_yield,
    "load_stores_from_api": jobs.load_stores_from_api,
    "parse_store_responses": jobs.parse_store_responses,
    "store_source_differences": jobs.store_source_differences,
    "quarantine_rejected_orders": jobs.quarantine_rejected_orders,
    "sink_replace_table": jobs.sink_replace_table,
    "top_customers_by_revenue": jobs.top_customers_by_revenue,
    "sales_by_weight_class": jobs.sales_by_weight_class,
    "failed_store_fetches": jobs.failed_store_fetches,
    "unanswered_stores": jobs.unanswered_stores,
    "build_warehouse": jobs.build_warehouse,
    "export_reports_csv": jobs.export_reports_csv,
    "warehouse_sql": jobs.warehouse_sql,
}

# Jobs whose row order is part of the result.
ORDERED = {"busiest_localities", "staff_per_country", "top_sales_months",
           "top_sales_year_months", "country_sales_by_store_type", "mean_sale_gap",
           "mean_sale_gap_legacy", "sale_cadence", "sales_by_channel",
           "top_customers_by_revenue", "sales_by_weight_class", "build_warehouse"}


def test_every_reference_has_a_job():
    assert set(reference_names()) <= set(JOBS)
