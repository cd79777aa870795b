"""Sales warehouse on Spark: raw storefront events, catalog and IP lookup to a star schema and reports."""
