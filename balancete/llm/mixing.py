"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source's target determines the expected number of copies of each of its documents, in proportion
to the document's priority. The integer part is always included. The fractional part is the
inclusion probability of one extra copy: documents are ranked by random odds divided by the odds of
that probability, and a fixed-size sample is selected. Sampling is stratified by document size, so
fixing the number of documents also nearly fixes the number of words.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from balancete.llm.expressions import WORD_PATTERN, count_matches, empty_if_null
from balancete.operators.lookup import Lookup
from balancete.operators.ranking import with_position
from balancete.operators.staging import stage, stage_with_metrics

# Log-scale bins per doubling. They bound the size of the histogram used to compute a source's sample sizes.
SIZE_CLASS_STEPS = 2
PRIORITY_STEPS = 64

_STRATUM_COLUMNS = ["source", "size_class"]


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return count_matches(empty_if_null("text"), WORD_PATTERN)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_copies: int = 2,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add the number of ``copies`` to sample of each row, and its source's ``source_size`` and ``target``.

    ``docs`` has ``doc_id``, ``source`` and ``size``; ``weights`` has ``source`` and ``weight``. See
    :func:`compute_source_targets` for the targets. By default ``priority`` grows with the logarithm of
    the size, which mildly favours whole articles over fragments.

    Null is treated as a regular source, and a source without a weight is not sampled. Neither is a row
    whose size or priority is null or not positive. Every row is a separate sampling unit, even if it is
    a duplicate or has a null id, and the result doesn't depend on partitioning. Existing columns with
    the output names are overwritten, and empty input gives empty output.
    """
    priority = log2(col("size") + 2) if priority is None else priority
    size = greatest(col("size").cast("long"), lit(0))
    annotated_docs = docs.select(
        struct("*").alias("row"),
        _source_join_key().alias("source"),
        size.alias("size"),
        coalesce(floor(log2(size) * SIZE_CLASS_STEPS), lit(-1)).alias("size_class"),
        when(
            size > 0,
            F.pow(2, F.round(log2(priority) * PRIORITY_STEPS) / PRIORITY_STEPS),
        ).alias("priority"),
        xxhash64(lit(seed), "doc_id", size).alias("lot"),
    ).fillna({"priority": 0.0})
    annotated_docs, sampling_units = _resolve_sample_key_collisions(annotated_docs)
    aggregations = count("*").alias("rows"), F.sum("size").alias("words")
    histogram = stage(
        sampling_units.groupBy(*_STRATUM_COLUMNS, "priority").agg(*aggregations)
    )

    source_sizes = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    keyed_weights = weights.groupBy(_source_join_key().alias("source")).agg(
        F.max("weight").alias("weight")
    )
    targets = compute_source_targets(
        source_sizes.join(keyed_weights, "source", "left"), share, max_copies
    )
    strata = Lookup(
        _plan_strata(histogram.join(targets, "source"), max_copies), *_STRATUM_COLUMNS
    )

    expected_copies = least(lit(float(max_copies)), col("scale") * col("priority"))
    probability = expected_copies - floor(expected_copies)
    uniform = (shiftrightunsigned("lot", 12) + 0.5) / 2**52
    rank = try_divide(uniform / (1 - uniform), probability / (1 - probability))
    candidates = strata.join(sampling_units).where(
        (probability > 0) & (col("sample_size") > 0)
    )
    ranked = with_position(
        candidates.select(*_STRATUM_COLUMNS, "sample_size", rank.alias("rank")),
        ["rank"],
        _STRATUM_COLUMNS,
    )
    # Join only each stratum's cutoff rank back to the documents to avoid shuffling their text.
    cutoffs = ranked.where("position = sample_size").select(
        *_STRATUM_COLUMNS, col("rank").alias("last_rank")
    )
    plan = Lookup(
        strata.rows.join(cutoffs, _STRATUM_COLUMNS, "left"), *_STRATUM_COLUMNS
    )
    copies = floor(expected_copies) + when(rank <= col("last_rank"), 1).otherwise(0)
    row = (
        col("row")
        .withField("source_size", col("source_size"))
        .withField("target", col("target"))
    )
    return (
        plan.join(annotated_docs, "left", sampling_units)
        .select(row.withField("copies", copies).alias("row"))
        .select("row.*")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, once per copy assigned by :func:`plan_mix`. Sizes are measured in words."""
    sized_docs = docs.select(
        "doc_id", "source", word_count().alias("size"), struct("*").alias("document")
    )
    mix_plan = plan_mix(sized_docs, weights, share, max_copies, seed=seed)
    return mix_plan.select(inline(array_repeat("document", col("copies").cast("int"))))


def assign_weights_round_robin(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2)
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return sources.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` column computed from ``source_size`` and ``weight``.

    A budget of ``share`` times the total size is allocated by weight. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed until none exceeds its cap.
    """
    sources, metrics = stage_with_metrics(sources, size=F.sum("source_size"))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * max_copies
    size_per_weight, previous_capped_size = 0.0, None
    while True:
        is_capped = cap <= weight * size_per_weight
        aggregations = F.sum(when(is_capped, cap).otherwise(0)), F.sum(
            when(~is_capped, weight)
        )
        capped_size, uncapped_weight = sources.agg(*aggregations).first()
        if not uncapped_weight or capped_size == previous_capped_size:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * size_per_weight)
            )
        size_per_weight = max(
            size_per_weight, (share * metrics["size"] - capped_size) / uncapped_weight
        )
        previous_capped_size = capped_size


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null string so that joins don't drop null sources."""
    return to_json(array(col("source").cast("string")))


def _resolve_sample_key_collisions(
    annotated_docs: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Rehash rows whose sample key (``lot``) collides. Return all rows and a staged copy without ``row``.

    Only the colliding rows are shuffled with their full payload, to assign row numbers.
    """
    sampling_units = stage(annotated_docs.drop("row"))
    collisions = Lookup(
        sampling_units.groupBy("lot").count().where("count > 1").select("lot"), "lot"
    )
    if not collisions.count:
        return annotated_docs, sampling_units
    # Identical rows are interchangeable, so the input partition id is a safe tiebreaker.
    # It also splits up large groups of duplicates, which limits skew.
    sort_keys = {
        "content": xxhash64(col("row").cast("string")),
        "origin": spark_partition_id(),
    }
    numbered = with_position(
        collisions.join(annotated_docs.withColumns(sort_keys), "semi", sampling_units),
        list(sort_keys),
        ["lot"],
    )
    rehashed = numbered.withColumn("lot", xxhash64("lot", "position")).select(
        *annotated_docs.columns
    )
    resolved_units = stage(
        collisions.join(sampling_units, "anti").unionByName(rehashed.drop("row"))
    )
    return (
        collisions.join(annotated_docs, "anti", sampling_units).unionByName(rehashed),
        resolved_units,
    )


def _plan_strata(histogram: DataFrame, max_copies: int) -> DataFrame:
    """Compute the ``sample_size`` and the ``scale`` from priority to expected copies, per source and size class."""

    def allocate_samples(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values(["priority", "size_class"], ascending=False)
        scale = _solve_priority_scale(bins[bins.priority > 0], max_copies)
        probability = np.minimum(max_copies, scale * bins.priority) % 1
        expected = (
            bins[["rows", "words"]]
            .mul(probability, axis=0)
            .assign(available=bins.rows * (probability > 0))
        )
        # Carry each size class's rounding error over to the classes of shorter documents.
        sample_sizes, residual_words = {}, 0.0
        for size_class, rows, words, available in (
            expected.groupby(bins.size_class).sum()[::-1].itertuples()
        ):
            mean_size = words / rows if rows else 1.0
            sample_sizes[size_class] = min(
                max(round((residual_words + words) / mean_size), 0), available
            )
            residual_words += words - sample_sizes[size_class] * mean_size
        strata = bins[
            ["source", "size_class", "source_size", "target"]
        ].drop_duplicates()
        return strata.assign(
            scale=scale, sample_size=strata.size_class.map(sample_sizes)
        )

    schema = "source string, size_class long, source_size long, target double, scale double, sample_size long"
    return histogram.groupBy("source").applyInPandas(allocate_samples, schema)


def _solve_priority_scale(bins: pd.DataFrame, max_copies: int) -> float:
    """Return the priority scale factor at which the expected word count meets the target.

    ``bins`` must be sorted by descending priority. Each bin gives a candidate factor by assuming that
    exactly the preceding bins are capped at ``max_copies``. A wrong assumption overestimates the word
    count, so the largest candidate is the correct one.
    """
    capped_words = max_copies * (bins.words.cumsum() - bins.words)
    uncapped_weighted_words = (bins.words * bins.priority)[::-1].cumsum()
    return (
        float(((bins.target - capped_words) / uncapped_weighted_words).max())
        if len(bins)
        else 0.0
    )
