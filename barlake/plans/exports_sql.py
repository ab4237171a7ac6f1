"""DuckDB reference SQL for the export queries."""

from barlake.plans.common_sql import STORED_LAYER_CTES, STORED, utc_timestamp, with_ctes

_SUMMARY_AGGREGATES = "count(*), count(DISTINCT stock_symbol), min(date), max(date)"

EXPORT_LAYERS = f"""{STORED_LAYER_CTES},
published (table_name, folder, row_count, symbols, first_date, last_date) AS (
    SELECT 'stocks', 'dimensions', count(*), count(DISTINCT stock_symbol), NULL::DATE, NULL::DATE FROM stocks
    UNION ALL SELECT 'raw_stock_data', 'bronze_layer', {_SUMMARY_AGGREGATES} FROM raw_stock_data
    UNION ALL SELECT 'processed_stock_prices', 'silver_layer', {_SUMMARY_AGGREGATES} FROM silver
    UNION ALL SELECT 'stock_analytics', 'gold_layer', {_SUMMARY_AGGREGATES} FROM gold)
SELECT table_name, folder, CASE WHEN row_count = 0 THEN 'empty' ELSE 'published' END AS status,
       row_count, symbols, first_date, last_date
FROM published"""

EXPORT_TEXT_DATES = f"""{with_ctes(STORED)}
SELECT * REPLACE (
    strftime(date, '%Y-%m-%d') AS date,
    strftime({utc_timestamp("data_ingestion_timestamp")}, '%Y-%m-%d %H:%M:%S') AS data_ingestion_timestamp)
FROM stored"""
