"""Jobs over whole tables: loads, checks, reports and the warehouse build."""
