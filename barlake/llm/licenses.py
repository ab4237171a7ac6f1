"""License notice detection using only built-in DataFrame functions.

Texts are split into overlapping windows of word shingles. MinHash LSH retrieves candidate templates for each
window, and exact containment (the fraction of a template's shingles in the window) verifies them.

Band collisions require a window to be similar to the template it contains, which is ensured in two ways. Templates
are grouped by length into *scales*, each with its own window size. Windows also keep only shingles found in
a template of their scale, since no others can contribute to a match. Most text therefore produces no windows.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    from_json,
    greatest,
    least,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from barlake.llm.documents import select_keyed_texts
from barlake.llm.license_templates import STANDARD_TEMPLATES, Template

# These limits cap the broadcast size while still allowing the full texts of several hundred licenses.
MAX_TEMPLATE_CHARS = 4_000_000
MAX_TEMPLATES = 5_000

MIN_TEMPLATE_WORDS = 3

# A window spans three strides, and two strides fit a template made up to 25% longer by insertions.
_STRIDES_PER_WINDOW = 3
_WINDOW_WIDTH_FACTOR = 1.25

_SCALE_COLUMNS = ["width", "stride"]


@dataclass(frozen=True)
class ScanSettings:
    """License scan settings. A template matches a window containing at least ``min_containment`` of its shingles.

    The number of LSH bands is chosen so that the worst-case false negative probability for such a window
    is at most ``max_miss``. A template with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    band_rows: int = 2
    max_miss: float = 1e-3

    def __post_init__(self):
        if self.shingle_words < MIN_TEMPLATE_WORDS or not 0 < self.min_containment <= 1:
            raise ValueError(
                f"shingles need {MIN_TEMPLATE_WORDS} words or more, and a containment in (0, 1]"
            )

    def bands(self, max_size_ratio: float) -> int:
        """Return the number of LSH bands needed, given the maximum ratio of window shingles to template shingles."""
        min_jaccard = self.min_containment / (max_size_ratio + 1 - self.min_containment)
        return math.ceil(
            math.log(self.max_miss) / math.log1p(-(min_jaccard**self.band_rows))
        )


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row per ``doc_id`` and matched ``license``, with the best match's ``containment`` and ``shingles``.

    Words are lowercased alphanumeric runs. Null and empty texts never match, nor do templates with fewer than
    three words. Rows with duplicate or null ids are scanned separately, then aggregated by id.
    """
    catalog_df = _build_template_catalog(
        docs.sparkSession, templates, settings.shingle_words
    )
    max_size_ratio = catalog_df.agg(
        F.max(_STRIDES_PER_WINDOW * col("stride") / size("wanted"))
    ).first()[0]
    num_bands = settings.bands(max_size_ratio or _STRIDES_PER_WINDOW)

    index_df = catalog_df.select(
        "template", *_SCALE_COLUMNS, _band_keys("wanted", num_bands, settings.band_rows)
    )
    candidates_df = (
        _build_shingle_windows(docs, catalog_df, settings)
        .select("*", _band_keys("present", num_bands, settings.band_rows))
        .join(broadcast(index_df), [*_SCALE_COLUMNS, "band"])
        .drop("band")
        .distinct()
    )
    verified_df = (
        candidates_df.join(
            broadcast(catalog_df.select("template", "license", "wanted")), "template"
        )
        .withColumn("shingles", size(array_intersect("wanted", "present")))
        .withColumn("containment", col("shingles") / size("wanted"))
        .filter(col("containment") >= settings.min_containment)
    )
    best_match = F.max(struct("containment", "shingles")).alias("best")
    return (
        verified_df.groupBy("key.doc_id", "license")
        .agg(best_match)
        .select("doc_id", "license", "best.*")
    )


def detect_document_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return the best ``license``, its ``containment`` and all ``licenses`` for each ``doc_id``, including null.

    Matches are ranked by highest containment, then most matched shingles, then license name. A document without
    a notice gets a null license, a containment of 0 and an empty list.
    """
    sort_key = struct(
        (-col("containment")).alias("lack"),
        (-col("shingles")).alias("brevity"),
        "license",
    )
    matches_df = find_license_matches(docs, templates, settings).select(
        "doc_id", sort_key.alias("match")
    )
    all_docs_df = matches_df.unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    )
    ranked_df = all_docs_df.groupBy("doc_id").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    return ranked_df.selectExpr(
        "doc_id",
        "get(matches, 0).license AS license",
        "coalesce(-get(matches, 0).lack, 0D) AS containment",
        "matches.license AS licenses",
    )


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{N}]+"), 0)


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[Template], shingle_words: int
) -> DataFrame:
    """Return each template's index, license, scale, shingles (``phrases``) and shingle hashes (``wanted``)."""
    if (
        len(templates) > MAX_TEMPLATES
        or sum(len(text or "") for _, text in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            "too many templates for one scan; split them and join the matches"
        )
    templates_json = json.dumps(
        [{"license": name, "text": text} for name, text in templates]
    )
    entries = from_json(
        lit(templates_json), "array<struct<license: string, text: string>>"
    )
    num_shingles = size("words") - col("width") + 1
    min_stride = greatest(
        num_shingles * _WINDOW_WIDTH_FACTOR / (_STRIDES_PER_WINDOW - 1), lit(1)
    )
    shingles = transform(
        sequence(lit(1), num_shingles),
        lambda n: array_join(F.slice("words", n, "width"), " "),
    )
    return (
        spark.range(1, numPartitions=1)
        .select(posexplode(entries).alias("template", "entry"))
        .select("template", "entry.license", _tokenize("entry.text").alias("words"))
        .filter(size("words") >= MIN_TEMPLATE_WORDS)
        .withColumn("width", least(size("words"), lit(shingle_words)))
        .withColumn("stride", F.pow(2, ceil(log2(min_stride))).cast("int"))
        .withColumn("phrases", array_distinct(shingles))
        .withColumn("wanted", transform("phrases", lambda shingle: xxhash64(shingle)))
    )


def _build_shingle_windows(
    docs: DataFrame, catalog: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return the shingle hashes (``present``) of each window with enough shingles to match a template of its scale."""
    vocabulary_df = (
        catalog.select(
            *_SCALE_COLUMNS,
            size("wanted").alias("size"),
            explode("phrases").alias("phrase"),
        )
        .groupBy(*_SCALE_COLUMNS, "phrase")
        .agg(F.min("size").alias("smallest_template"))
        .withColumn(
            "opening",
            xxhash64(*(split("phrase", " ")[n] for n in range(MIN_TEMPLATE_WORDS))),
        )
    )
    shifted = [
        F.slice("words", n + 1, size("words")).alias(f"word{n}")
        for n in range(settings.shingle_words)
    ]
    words = [col(f"ahead.word{n}") for n in range(settings.shingle_words)]
    positions_df = (
        select_keyed_texts(docs)
        .select("key", _tokenize("text").alias("words"))
        .select("key", posexplode(arrays_zip(*shifted)).alias("position", "ahead"))
        .withColumn("opening", xxhash64(*words[:MIN_TEMPLATE_WORDS]))
    )
    # Use the prefix hash as the join key so that one join covers every shingle width, then verify the full shingle.
    matched_df = positions_df.join(broadcast(vocabulary_df), "opening").filter(
        array_join(F.slice(array(*words), 1, "width"), " ") == col("phrase")
    )
    last_window = expr("position DIV stride")
    return (
        matched_df.withColumn(
            "window",
            explode(sequence(last_window - (_STRIDES_PER_WINDOW - 1), last_window)),
        )
        .groupBy("key", *_SCALE_COLUMNS, "window")
        .agg(
            collect_set(xxhash64("phrase")).alias("present"),
            F.min("smallest_template").alias("smallest"),
        )
        .filter(size("present") / col("smallest") >= settings.min_containment)
        .drop("smallest")
    )


def _band_keys(shingles_col: str, num_bands: int, band_rows: int) -> Column:
    """Explode into one row per LSH ``band``, holding the hash of the band index and its MinHash values."""

    def hash_band(band: Column) -> Column:
        def compute_minhash(row: int) -> Column:
            return array_min(
                transform(
                    shingles_col,
                    lambda shingle: xxhash64(band * band_rows + row, shingle),
                )
            )

        return xxhash64(band, *map(compute_minhash, range(band_rows)))

    return explode(transform(sequence(lit(0), lit(num_bands - 1)), hash_band)).alias(
        "band"
    )
