"""Rank filings for audit by how far they deviate from the insurer's history and from its peers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    hypot,
    median,
    struct,
    when,
)

from balancete.functions.statistics import binned_quantiles
from balancete.operators.filings import (
    account_code,
    closing_balance,
    select_distinct_lines,
    keep_latest_filings,
    aggregate_by_filing,
)
from balancete.operators.lookup import Lookup
from balancete.operators.ranking import with_position
from balancete.operators.staging import stage
from balancete.plans.filings.accounts import CARE_COSTS_PREFIX, REVENUE_PREFIX
from balancete.plans.inputs import load_current_insurers
from balancete.sources.tables import read_table

# Per-filing metrics. Each is a logarithm or a ratio, so insurer size doesn't dominate the score.
MEASURES = {
    "volume": "ln(1 + coalesce(sum(abs(valor)), 0))",
    "line_count": "ln(count(*))",
    "revenue_share": f"try_divide(sum(IF(conta LIKE '{REVENUE_PREFIX}%', abs(valor), 0)), sum(abs(valor)))",
    "care_cost_share": f"try_divide(sum(IF(conta LIKE '{CARE_COSTS_PREFIX}%', abs(valor), 0)), sum(abs(valor)))",
    "negative_share": "try_divide(sum(greatest(-valor, 0)), sum(abs(valor)))",
    "unreadable_share": "count_if(valor IS NULL) / count(*)",
}
_SHIFT_COLUMNS = [f"{name}_shift" for name in MEASURES]

# The interquartile range of a normal distribution, in standard deviations.
_IQR_TO_STDDEV_DIVISOR = 1.349
# Lower bound on the estimated standard deviation, so a near-constant metric can't yield unbounded scores.
_MIN_SPREAD = 0.1
# Insurers legitimately differ from their peers, so peer deviations weigh less than historical ones.
_PEER_WEIGHT = 0.5
_MIN_HISTORY = 3


def score_filings(raw_lines: DataFrame, insurers: DataFrame) -> DataFrame:
    """Score the latest filing for each insurer and quarter, and store its rank in ``position``.

    Peers are filings with the same quarter and insurer type; unknown insurers form a separate
    type. ``peer_score`` is the filing's largest robust z-score among its peers across all
    ``MEASURES``. ``history_score`` is the same statistic for its shift from the insurer's own
    median, so market-wide shifts are ignored; it is 0 with fewer than three filings. ``score``
    combines the two, and ``reason`` names the metric with the largest weighted z-score.
    """
    lines = select_distinct_lines(
        raw_lines, conta=account_code(), valor=closing_balance().cast("double")
    )
    filings = keep_latest_filings(
        aggregate_by_filing(
            lines, *(expr(sql).alias(name) for name, sql in MEASURES.items())
        )
    )
    filing_metrics = stage(
        filings.withColumns(
            {
                shift: _deviation_from_insurer_median(col(name))
                for name, shift in zip(MEASURES, _SHIFT_COLUMNS)
            }
        )
        .join(
            insurers.select("registro_ans", "razao_social", "modalidade"),
            "registro_ans",
            "left",
        )
        .withColumn("peers", struct("quarter", "modalidade"))
    )

    weights = dict.fromkeys(MEASURES, _PEER_WEIGHT) | dict.fromkeys(_SHIFT_COLUMNS, 1)
    top_metric = greatest(
        *(
            expr(f"({name} * {weight}D AS z, '{name}' AS name)")
            for name, weight in weights.items()
        )
    )
    history_score = greatest(*_SHIFT_COLUMNS)
    peer_score = greatest(*MEASURES)
    scored = _to_robust_z_scores(filing_metrics).select(
        "registro_ans",
        "razao_social",
        "modalidade",
        "quarter",
        "source_file",
        history_score.alias("history_score"),
        peer_score.alias("peer_score"),
        hypot(history_score, peer_score * _PEER_WEIGHT).alias("score"),
        top_metric["name"].alias("reason"),
    )
    return with_position(scored, [desc("score"), "registro_ans", "quarter"])


def _deviation_from_insurer_median(value: Column) -> Column:
    insurer_window = Window.partitionBy("registro_ans")
    return when(
        count("*").over(insurer_window) >= _MIN_HISTORY,
        value - median(value).over(insurer_window),
    )


def _to_robust_z_scores(filing_metrics: DataFrame) -> DataFrame:
    """Replace each metric and shift with its absolute z-score, based on the peer group's median and IQR."""
    feature_columns = [*MEASURES, *_SHIFT_COLUMNS]
    quartiles = filing_metrics.groupBy("peers").agg(
        *(
            binned_quantiles(name, 0.25, 0.5, 0.75).alias(f"{name}_q")
            for name in feature_columns
        )
    )
    deviations = {name: expr(f"{name} - {name}_q[1]") for name in feature_columns}
    # Re-centre on the insurer's median after removing the market-wide shift. Otherwise a single
    # outlier could pull that median away from the insurer's normal filings.
    deviations.update(
        {
            name: _deviation_from_insurer_median(deviations[name])
            for name in _SHIFT_COLUMNS
        }
    )
    scales = {
        name: f"greatest(({name}_q[2] - {name}_q[0]) / {_IQR_TO_STDDEV_DIVISOR}, {_MIN_SPREAD})"
        for name in feature_columns
    }
    return (
        Lookup(quartiles, "peers")
        .join(filing_metrics)
        .withColumns(deviations)
        .withColumns(
            {
                name: expr(f"coalesce(abs({name}) / {scale}, 0)")
                for name, scale in scales.items()
            }
        )
    )


def filing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quarterly filing with its anomaly score and audit priority rank."""
    return score_filings(
        read_table(spark, data_dir, "statement_lines"),
        load_current_insurers(spark, data_dir),
    )
