"""DuckDB reference SQL for the response file queries."""

from barlake.plans.common_sql import (
    BAR_VALUES,
    BRONZE_VALUES,
    CURSORS,
    FEED,
    STORED,
    upsert_bronze_cte,
    try_parse_date,
    with_ctes,
)

_FIELDS = "['Date', 'Open', 'High', 'Low', 'Close', 'Volume', 'Adj Close']"

# ``file_bars``: typed bars parsed from all valid response files.
FILE_BARS = rf"""
texts AS (
    SELECT file_id, stock_symbol, fetched_at, file_format,
           list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS lines
    FROM feed_files WHERE fetch_error IS NULL),
numbered AS (
    SELECT * EXCLUDE (lines), string_split(lines[1], ',') AS header, unnest(lines) AS line,
           generate_subscripts(lines, 1) AS line_no
    FROM texts),
named AS (
    SELECT file_id, stock_symbol, fetched_at, file_format, line_no - 1 AS bar_no,
           CASE WHEN len(string_split(line, ',')) = len(header)
                THEN list_transform({_FIELDS}, lambda f: string_split(line, ',')[list_position(header, f)])
           END AS cells
    FROM numbered WHERE file_format = 'csv' AND line_no > 1
    UNION ALL
    SELECT file_id, stock_symbol, fetched_at, file_format, line_no,
           CASE WHEN json_valid(line) THEN list_transform({_FIELDS}, lambda f:
                CASE f WHEN 'Date' THEN json_extract_string(line, '/Date')
                       ELSE json_extract(line, '/' || f)::VARCHAR END)
           END
    FROM numbered WHERE file_format = 'json'),
typed AS (
    SELECT *, {try_parse_date("cells[1]")} AS date, cells[2:6] || [coalesce(cells[7], cells[5])] AS figures,
           list_transform(figures, lambda text: CASE
               WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN text::DOUBLE END) AS numbers
    FROM named),
file_bars AS (
    SELECT file_id, bar_no, stock_symbol, date, numbers[1] AS open_price, numbers[2] AS high_price,
           numbers[3] AS low_price, numbers[4] AS close_price, numbers[6] AS adjusted_close,
           try_cast(numbers[5] AS BIGINT) AS volume, fetched_at, file_format
    FROM typed
    QUALIFY bool_and(
        date IS NOT NULL AND numbers[5] IS NOT DISTINCT FROM floor(numbers[5])
        AND list_count(numbers) + len(list_filter(figures, lambda text: text IN ('', 'NaN', 'null'))) = 6
    ) OVER (PARTITION BY file_id)),
file_winners AS (
    SELECT {BRONZE_VALUES}, fetched_at AS data_ingestion_timestamp, file_id FROM file_bars
    QUALIFY row_number() OVER (
        PARTITION BY stock_symbol, date ORDER BY fetched_at DESC, file_id DESC, bar_no DESC) = 1)"""

SCAN_CSV_FILES = f"""{with_ctes(FILE_BARS)}
SELECT * EXCLUDE (fetched_at, file_format) FROM file_bars WHERE file_format = 'csv'"""

SCAN_JSON_FILES = f"""{with_ctes(FILE_BARS)}
SELECT * EXCLUDE (fetched_at, file_format) FROM file_bars WHERE file_format = 'json'"""

_FROM_CURSOR = f"""
    SELECT {BRONZE_VALUES}, data_ingestion_timestamp
    FROM file_winners JOIN cursors USING (stock_symbol) WHERE date >= start_date"""

BRONZE_INGEST_FILES = f"{with_ctes(STORED, CURSORS, FILE_BARS, upsert_bronze_cte(_FROM_CURSOR))} SELECT * FROM bronze"

_LATEST_ACROSS_CHANNELS = f"""
    SELECT {BRONZE_VALUES}, data_ingestion_timestamp
    FROM (SELECT * FROM file_winners UNION ALL SELECT {BRONZE_VALUES}, fetched_at, NULL FROM winners)
    JOIN cursors USING (stock_symbol) WHERE date >= start_date
    QUALIFY row_number() OVER (
        PARTITION BY stock_symbol, date ORDER BY data_ingestion_timestamp DESC, file_id NULLS LAST) = 1"""

BRONZE_INGEST_BOTH_CHANNELS = f"""{with_ctes(STORED, CURSORS, FEED, FILE_BARS, upsert_bronze_cte(_LATEST_ACROSS_CHANNELS))}
SELECT * FROM bronze"""

CHANNEL_DISAGREEMENTS = with_ctes(FEED, FILE_BARS) + " UNION ALL ".join(
    f"""
    SELECT date, stock_symbol, '{name}' AS column_name, winners.{name}::DOUBLE AS feed_value,
           file_winners.{name}::DOUBLE AS file_value, feed_seq, file_id
    FROM winners JOIN file_winners USING (date, stock_symbol) WHERE winners.{name} <> file_winners.{name}"""
    for name in BAR_VALUES.split(", ")
)
