"""A document quality classifier that requires only positive labels.

Features are extracted once and materialized, so training passes never re-read the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from barlake.llm.pu_learning import PuModel, PuSettings, fit_pu_model
from barlake.llm.text_signals import SIGNALS, text_signals
from barlake.llm.texts import map_texts
from barlake.operators.skew import join_lookup
from barlake.sources.scratch import materialize


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and the ``features`` of its full text. Null text is treated as empty."""
    return materialize(docs.select("doc_id", _features().alias("features")))


def train_quality_model(
    features: DataFrame,
    positives: DataFrame,
    prior: float | None = None,
    settings: PuSettings = PuSettings(),
) -> PuModel:
    """Train on all feature rows, labelling as high quality those whose ``doc_id`` is in ``positives``.

    ``prior``, the fraction of high-quality documents, is estimated if not provided. Duplicate feature rows
    are counted separately, positive ids are deduplicated, and null ids never match. If no document is
    labelled positive, every score is 0.5.
    """
    labels = positives.select("doc_id", lit(True).alias("trusted")).distinct()
    examples = join_lookup(features, labels, ["doc_id"], "left").selectExpr(
        "features", "trusted IS NOT NULL AS trusted"
    )
    return fit_pu_model(materialize(examples), len(SIGNALS), prior, settings)


def score_quality(features: DataFrame, model: PuModel) -> DataFrame:
    """Return each feature row's ``doc_id`` and ``score``, the probability that the document is high quality."""
    return features.select("doc_id", model.probability(col("features")).alias("score"))


def with_quality_score(docs: DataFrame, model: PuModel) -> DataFrame:
    """Add a quality ``score``, extracting features on the fly. Null and empty texts get the same score."""
    return docs.withColumn("score", model.probability(_features()))


def _features() -> Column:
    return map_texts(text_signals, "array<float>")
