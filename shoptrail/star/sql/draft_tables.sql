-- Shared step. The four tables of an unfiltered load.
draft_categories AS ({{star/dim_category_lenient}}),
draft_products AS ({{star/dim_product_draft}}),
draft_dates AS ({{star/dim_date_draft}}),
draft_facts AS ({{star/fact_events_draft}})
