"""Helpers for applying Python functions to text columns in Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Convert results to Arrow in batches of this size, since Python objects use far more memory.
_TEXTS_PER_BATCH = 128

# The first four Unicode planes, for building code point lookup tables. Higher planes have no letters or digits.
ALPHABET = np.arange(0x40000, dtype=np.uint32).view("<U1")


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string. Nulls become empty strings, and invalid UTF-8 bytes become U+FFFD."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").decode(errors="replace")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_texts(
    function: Callable[[str], object], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``function`` to each text and return a column of the given SQL type."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def for_each_text(texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(start, _TEXTS_PER_BATCH)
            for start in range(0, len(texts) or 1, _TEXTS_PER_BATCH)
        )
        return pa.concat_arrays(
            [
                pa.array(list(map(function, iter_strings(batch))), arrow_type)
                for batch in batches
            ]
        )

    return for_each_text(text)
