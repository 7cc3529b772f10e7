"""tillroll: a Spark warehouse for retail sales.

Extracts users, payment cards, stores, products, sale times and orders from their
operational sources, cleans them with native Spark expressions, validates types and
keys, replaces the star-schema tables, and reports on revenue, channels, stores,
staff and the pace of sales.
"""
