"""Analytics reports. Each takes DataFrames and returns a DataFrame without modifying any table.

Input naming conventions:

- ``bronze``: raw rows, which may contain duplicates and NaN;
- ``bars``: one row per symbol and date, NaN as null, no imputation (``deduplicate_bars``, or stored Bronze);
- ``silver``: the same with missing values imputed (``clean_bars``, or stored Silver);
- ``closes``: Silver rows for symbols that have a close price (``clean_closes``);
- ``deliveries``: accepted feed rows (``get_accepted_deliveries``).
"""
