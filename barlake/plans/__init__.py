"""Built-in queries: functions that take a SparkSession and a data directory and return a DataFrame.

The directory contains ``watchlist``, ``stocks``, ``raw_stock_data``, ``price_feed`` and ``feed_files``, each as
``NAME.parquet``. A query reads only the tables it needs and never modifies them. Queries that execute a job
do so as a dry run, in an isolated warehouse under the shared scratch directory. The data directory may also
be a warehouse root, in which case reports read from its stored layers.

Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, and the tests compare their results.
"""
