"""Single-factor model based on the first principal component of daily returns across all symbols.

The standardised return matrix has one row per date and one column per symbol. Only the symbol dimension grows
with the market, so the eigenproblem is solved on the date-by-date Gram matrix. Each task sums its symbols'
contributions to the product of that matrix with a small block of vectors, and each loading is then a dot
product with the leading eigenvector. The Gram matrix is never materialised, so the same method works for
calendars of any length.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pandas_udf,
    stddev_samp,
    struct,
    unix_date,
)

from barlake.functions.numbers import subtract_group_min, varies
from barlake.operators.indicators import get_plausible_returns
from barlake.operators.similarity import dense_rows
from barlake.schemas import SYMBOL
from barlake.sources.scratch import materialize

_DIRECTIONS_PER_PASS = 64
_TOLERANCE = 1e-11


def compute_factor_loadings(closes: DataFrame, min_returns: int = 200) -> DataFrame:
    """Compute each symbol's ``loading`` on the first principal component, and the explained variance ratio.

    The loading vector has unit norm and a positive sum. Missing returns are treated as 0.
    """
    standardised_returns = materialize(_standardise_returns(closes, min_returns))
    calendar = np.sort(
        [
            row["day"]
            for row in standardised_returns.select(explode("days").alias("day"))
            .distinct()
            .collect()
        ]
    )
    if not len(calendar):
        return standardised_returns.selectExpr(
            SYMBOL, "observations", "0D AS loading", "0D AS explained_share"
        )
    variance, daily_factor = _compute_leading_eigenpair(standardised_returns, calendar)

    @pandas_udf("double")
    def compute_loading(days: pd.Series, scores: pd.Series) -> pd.Series:
        return pd.Series(
            _align_to_calendar(days, scores, calendar)
            @ daily_factor
            / np.sqrt(variance)
        )

    loadings = standardised_returns.select(
        SYMBOL, "observations", compute_loading("days", "scores").alias("loading")
    )
    loading_sum, total_variance = loadings.agg(
        F.sum("loading"), expr("sum(observations - 1)")
    ).first()
    return loadings.withColumns(
        {
            "loading": col("loading") * (-1 if loading_sum < 0 else 1),
            "explained_share": lit(variance / total_variance),
        }
    )


def _standardise_returns(closes: DataFrame, min_returns: int) -> DataFrame:
    return (
        get_plausible_returns(closes)
        .withColumn("daily_return", subtract_group_min("daily_return", SYMBOL))
        .groupBy(SYMBOL)
        .agg(
            count("*").alias("observations"),
            collect_list(struct(unix_date("date").alias("day"), "daily_return")).alias(
                "history"
            ),
            avg("daily_return").alias("mean"),
            stddev_samp("daily_return").alias("deviation"),
            varies("daily_return").alias("varies"),
        )
        .where((col("observations") >= min_returns) & col("varies"))
        .selectExpr(
            SYMBOL,
            "observations",
            "history.day AS days",
            "transform(history.daily_return, r -> (r - mean) / deviation) AS scores",
        )
    )


def _compute_leading_eigenpair(
    standardised_returns: DataFrame, calendar: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the Gram matrix's largest eigenvalue and its unit eigenvector using block Lanczos.

    Each iteration extends the basis with the product of the Gram matrix and the latest block. A few
    iterations usually suffice, and termination is guaranteed because a full basis gives the exact result.
    """
    basis = basis_product = np.empty((len(calendar), 0))
    block_product = np.random.default_rng(0).standard_normal(
        (len(calendar), _DIRECTIONS_PER_PASS)
    )
    while True:
        block = np.linalg.qr(np.hstack([basis, block_product])).Q[:, basis.shape[1] :]
        block_product = _multiply_gram_matrix(standardised_returns, calendar, block)
        basis = np.hstack([basis, block])
        basis_product = np.hstack([basis_product, block_product])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ basis_product)
        leading_vector = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            basis_product @ eigenvectors[:, -1] - eigenvalues[-1] * leading_vector
        )
        if residual <= _TOLERANCE * eigenvalues[-1] or basis.shape[1] == len(calendar):
            return float(eigenvalues[-1]), leading_vector


def _multiply_gram_matrix(
    standardised_returns: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the date-by-date Gram matrix by ``basis``, summing within each partition and then by date."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(basis)
        for batch in batches:
            scores = _align_to_calendar(batch["days"], batch["scores"], calendar)
            total += scores.T @ (scores @ basis)
        yield pd.DataFrame({"position": np.arange(len(total)), "sums": list(total)})

    sums = (
        standardised_returns.select("days", "scores")
        .mapInPandas(compute_partial_sums, "position int, sums array<double>")
        .groupBy("position")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
    )
    return np.stack(sums.toArrow().sort_by("position")["sums"].to_numpy())


def _align_to_calendar(
    days: pd.Series, scores: pd.Series, calendar: np.ndarray
) -> np.ndarray:
    return dense_rows(days.map(calendar.searchsorted), scores, len(calendar))
