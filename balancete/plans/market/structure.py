"""Expense distribution by state, insurer type and insurer. A null state is treated as its own group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    row_number,
)

from balancete.functions.amounts import (
    TOTAL_TYPE,
    rounded_ratio,
    sum_amounts,
    sum_or_zero,
)
from balancete.functions.periods import add_quarters, to_quarter
from balancete.operators.ranking import with_position
from balancete.operators.staging import stage
from balancete.operators.totals import previous_quarter_value, quarter_totals
from balancete.plans.inputs import load_fact_and_dimension


def decompose_expense_growth(facts: DataFrame, insurers: DataFrame) -> DataFrame:
    """Decompose growth per state and quarter: total = previous_total + entering - leaving + continuing."""
    totals = (
        quarter_totals(facts)
        .join(insurers, "registro_ans")
        .withColumn("following", add_quarters("quarter", 1))
    )
    # Emit each total twice: as its own quarter's current value and as the next quarter's previous value.
    stacked = totals.selectExpr(
        "registro_ans",
        "uf",
        "stack(2, quarter, total, NULL, following, NULL, total) AS (quarter, now, before)",
    )
    paired_totals = stacked.groupBy("registro_ans", "uf", "quarter").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    components = {
        "previous_total": "before",
        "entering": "IF(before IS NULL, now, NULL)",
        "leaving": "IF(now IS NULL, before, NULL)",
        "continuing": "now - before",
        "total": "now",
    }
    component_sums = (
        sum_or_zero(expr(sql)).alias(name) for name, sql in components.items()
    )
    state_totals = stage(paired_totals.groupBy("uf", "quarter").agg(*component_sums))
    min_quarter, max_quarter = (
        state_totals.agg(agg_func("quarter")).scalar() for agg_func in (F.min, F.max)
    )
    return state_totals.filter(
        (col("quarter") > min_quarter) & (col("quarter") < max_quarter)
    )


def growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each state's quarterly change in expenses into entering, leaving and continuing insurers."""
    return decompose_expense_growth(*load_fact_and_dimension(spark, data_dir))


def build_expense_cube(facts: DataFrame, insurers: DataFrame) -> DataFrame:
    """Aggregate totals and insurer counts by state, type and quarter, including all subtotals.

    ``rolled`` is the grouping ID: a bitmask of the rolled-up dimensions (state = 4, type = 2, quarter = 1).
    """
    quarter = to_quarter("data_evento").alias("quarter")
    totals = facts.groupBy("registro_ans", quarter).agg(F.sum("valor").alias("total"))
    # Flagging each insurer's first quarter makes the distinct counts additive, so the cube can
    # run on pre-aggregated rows.
    is_first = (
        row_number().over(Window.partitionBy("registro_ans").orderBy("quarter")) == 1
    )
    pre_aggregated = (
        totals.withColumn("is_first", is_first)
        .join(insurers, "registro_ans")
        .groupBy("uf", "modalidade", "quarter")
        .agg(
            F.sum("total").alias("total"),
            count("*").alias("present"),
            count_if("is_first").alias("new"),
        )
    )
    cube = pre_aggregated.cube("uf", "modalidade", "quarter").agg(
        grouping_id().cast("int").alias("rolled"),
        sum_amounts("total").alias("total"),
        expr("IF(grouping(quarter) = 1, sum(new), sum(present)) AS insurers"),
    )
    mean = rounded_ratio(col("total"), col("insurers")).cast(TOTAL_TYPE)
    return cube.select(
        "rolled",
        "uf",
        "modalidade",
        "quarter",
        "total",
        "insurers",
        mean.alias("mean_per_insurer"),
    )


def state_type_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expenses, insurer count and mean per insurer for every combination of state, type and quarter."""
    return build_expense_cube(*load_fact_and_dimension(spark, data_dir))


def _rank_within_state(totals: DataFrame, insurers: DataFrame) -> DataFrame:
    totals_with_state = totals.join(insurers, "registro_ans").select(
        "uf", "quarter", "registro_ans", "total"
    )
    return with_position(
        totals_with_state, [desc("total"), "registro_ans"], within=["uf", "quarter"]
    )


def top_insurers_by_state(
    facts: DataFrame, insurers: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` insurers by expenses per state and quarter, with their previous quarter's rank."""
    ranked = _rank_within_state(quarter_totals(facts), insurers)
    with_previous_rank = ranked.withColumn(
        "previous_position", previous_quarter_value("position", "registro_ans")
    )
    return (
        with_previous_rank.filter(col("position") <= top_n)
        .join(insurers.select("registro_ans", "razao_social"), "registro_ans")
        .selectExpr(
            "uf",
            "quarter",
            "int(position)",
            "registro_ans",
            "razao_social",
            "total",
            "previous_position",
        )
    )


def state_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three insurers by expenses in each state and quarter."""
    return top_insurers_by_state(*load_fact_and_dimension(spark, data_dir))


def concentration_metrics(facts: DataFrame, insurers: DataFrame) -> DataFrame:
    """Compute the Herfindahl index, top-four share and Gini index of positive totals per state and quarter.

    The Gini index uses the rank-based formula, which avoids a pairwise self-join.
    """
    market_stats = (
        _rank_within_state(quarter_totals(facts).filter("total > 0"), insurers)
        .groupBy("uf", "quarter")
        .agg(
            count("*").alias("insurers"),
            sum_amounts("total").alias("total"),
            expr("sum(pow(total, 2)) AS squares"),
            expr("sum(IF(position <= 4, total, 0)) AS top4"),
            expr("sum(total * (2 * position - 1)) AS weighted"),
        )
    )
    return market_stats.selectExpr(
        "uf",
        "quarter",
        "insurers",
        "total",
        "squares / pow(total, 2) * 10000 AS hhi",
        "double(top4) / double(total) AS top4_share",
        "double(total * insurers - weighted) / double(total * insurers) AS gini",
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of expenses among insurers in each state and quarter."""
    return concentration_metrics(*load_fact_and_dimension(spark, data_dir))
