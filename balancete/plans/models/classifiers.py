"""Classifiers that impute and validate labels. No item is predicted by a model trained on its own label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    left,
    lit,
    log10,
    sequence,
    split,
    transform,
)

from balancete.functions.amounts import zero_if_null
from balancete.functions.text import normal_form, repair_encoding, strip, trigrams
from balancete.operators.filings import account_code, account_group, closing_balance
from balancete.operators.naive_bayes import predict_held_out
from balancete.operators.staging import evaluate_once, stage
from balancete.plans.inputs import load_current_insurers
from balancete.sources.tables import read_table


def predict_insurer_types(raw_lines: DataFrame, insurers: DataFrame) -> DataFrame:
    """Predict each filing insurer's type from its account codes, descriptions and amount magnitudes.

    An insurer's tokens are its account codes and all their prefixes, the words in its
    descriptions, and the orders of magnitude of its amounts in each account class.
    """
    magnitude = floor(log10(F.abs(closing_balance()))).alias("magnitude")
    entries = raw_lines.select(
        strip("reg_ans").alias("id"), "cd_conta_contabil", "descricao", magnitude
    ).distinct()
    code = col("code")
    words = split(normal_form(repair_encoding(col("descricao"))), " ")
    prefix_tokens = transform(
        sequence(lit(0), F.length(code)), lambda length: left(code, length)
    )
    magnitude_token = concat(left(code, lit(1)), lit("e"), col("magnitude"))
    word_tokens = transform(words, lambda word: concat(lit(" "), word))
    token_arrays = (
        coalesce(tokens, array())
        for tokens in (prefix_tokens, array(magnitude_token), word_tokens)
    )
    # An insurer's entries share most tokens. Repartition by insurer to deduplicate them without another shuffle.
    coded_entries = evaluate_once(entries.repartition("id"), code=account_code())
    tokens = stage(
        coded_entries.select(
            "id", explode(concat(*token_arrays)).alias("token")
        ).distinct()
    )
    labels = insurers.selectExpr("registro_ans AS id", "modalidade AS label").join(
        tokens.select("id").distinct(), "id"
    )
    predictions = predict_held_out(labels, tokens.filter("trim(token) != ''"))
    return predictions.toDF("registro_ans", "modalidade", "predicted", "confidence")


def insurer_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insurer's registered type and the type predicted from its accounts."""
    return predict_insurer_types(
        read_table(spark, data_dir, "statement_lines"),
        load_current_insurers(spark, data_dir),
    )


def predict_account_groups(raw_lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Predict the two-digit account group of each distinct description from its trigrams.

    A description's known group is the most frequent group among statement lines with that description.
    """
    line_counts = (
        raw_lines.filter("descricao IS NOT NULL")
        .groupBy("descricao", "cd_conta_contabil")
        .count()
    )
    label_counts = line_counts.groupBy(
        col("descricao").alias("id"), account_group().alias("label")
    ).agg(F.sum("count").alias("votes"))
    fact_counts = (
        facts.filter("descricao_conta IS NOT NULL")
        .groupBy(col("descricao_conta").alias("id"))
        .count()
    )
    descriptions = stage(
        label_counts.unionByName(fact_counts, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            zero_if_null(F.sum("count")).alias("fact_rows"),
            expr(
                "min_by(label, struct(-votes, label)) FILTER (WHERE label IS NOT NULL) AS label"
            ),
        )
    )
    tokens = descriptions.select(
        "id", explode(trigrams(normal_form(repair_encoding(col("id"))))).alias("token")
    )
    return predict_held_out(descriptions, tokens).selectExpr(
        "id AS description",
        "fact_rows",
        "label AS known_group",
        "predicted AS predicted_group",
    )


def account_group_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an account group for every description, including warehouse ones, which have no account code."""
    lines = read_table(spark, data_dir, "statement_lines")
    facts = read_table(spark, data_dir, "despesas_consolidadas")
    return predict_account_groups(lines, facts)
