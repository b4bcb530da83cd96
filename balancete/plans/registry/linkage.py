"""Record linkage for the registry: grouping related companies and resolving duplicate records."""

from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    nullif,
    regexp_substr,
    struct,
    when,
)

from balancete.functions.amounts import sum_amounts, sum_or_zero
from balancete.functions.tax_ids import cnpj_root, valid_cnpj_digits
from balancete.functions.text import (
    extract_digits,
    normal_form,
    null_if_empty,
    repair_encoding,
    strip,
)
from balancete.operators.cleaning import (
    PLACEHOLDERS,
    aggregate_expenses_by_insurer,
    has_placeholder_name,
)
from balancete.operators.components import connected_components
from balancete.operators.lookup import Lookup
from balancete.operators.registry import ATTRIBUTE_COLUMNS
from balancete.operators.similarity import cluster_similar_names, find_similar_pairs
from balancete.operators.staging import stage
from balancete.plans.inputs import load_lines_and_insurers
from balancete.sources.tables import read_table

NAME_SIMILARITY_THRESHOLD = 0.8

# Matches a full-length tax id without its check digits. Skips placeholders made of one repeated digit.
_TAX_NUMBER_PATTERN = r"\A(?!(.)\1{13})[0-9]{12}(?=..\z)"


class MatchRule(NamedTuple):
    """A rule that links records matching on all ``fields``, unless any two of them conflict on ``veto``."""

    fields: tuple[str, ...]
    veto: str | None = None


# Related companies can share a tax id or a name, so only the registry key is sufficient on its own.
MATCH_RULES = (
    MatchRule(("key",)),
    MatchRule(("key_number", "tax_id")),
    MatchRule(("key_number", "name")),
    MatchRule(("tax_id", "name")),
    MatchRule(("tax_id", "state", "kind"), veto="key_number"),
    MatchRule(("name", "state", "kind"), veto="tax_number"),
)


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate legal names, which can split one company in reports grouped by name."""
    names = (
        read_table(spark, data_dir, "registry_rows")
        .select(normal_form("razao_social").alias("name"))
        .distinct()
    )
    return find_similar_pairs(names, NAME_SIMILARITY_THRESHOLD)


def find_company_groups(lines: DataFrame, insurers: DataFrame) -> DataFrame:
    """Group insurers into connected components, linked by a shared CNPJ root or an identical legal name."""
    name = when(~has_placeholder_name(), null_if_empty("razao_social"))
    insurers = stage(
        insurers.select("registro_ans", "razao_social", cnpj_root("cnpj").alias("root"))
    )
    match_keys = insurers.select(
        col("registro_ans").alias("node"),
        explode(array(_match_key("root", "root"), _match_key("name", name))).alias(
            "tie"
        ),
    )
    members = _with_connected_component(
        insurers.select("registro_ans"), "registro_ans", match_keys
    )

    insurer_expenses = aggregate_expenses_by_insurer(
        lines, insurers, sum_amounts("valor").alias("spent")
    )
    groups = (
        members.join(insurer_expenses, "registro_ans", "left")
        .groupBy("component")
        .agg(
            F.min("registro_ans").alias("group_key"),
            count("*").alias("group_size"),
            sum_or_zero("spent").alias("group_total"),
        )
    )
    return Lookup(groups, "component").join(members).drop("component")


def insurer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group insurers by CNPJ root and legal name, and add each group's total expenses."""
    return find_company_groups(*load_lines_and_insurers(spark, data_dir))


def resolve_entities(records: DataFrame) -> DataFrame:
    """Assign each registry record to a company entity. ``record_id`` must be unique.

    Fields are normalized first: keys for padding, leading zeros and annotations, tax ids for
    punctuation, and names for case, accents and encoding errors. Invalid tax ids and placeholder
    names are treated as missing, though a tax id with wrong check digits still vetoes a match with
    a different number. Names are fuzzy-matched. Records are then linked transitively using
    ``MATCH_RULES``. Adds ``entity_id`` (the entity's smallest record id), ``entity_records`` (its
    record count) and ``entity_keys`` (its distinct key count).
    """
    # Most records repeat unchanged in every edition, so deduplicate them before resolving.
    # Records without a key stay separate, even when identical, unless a rule links them.
    id_if_missing_key = when(
        null_if_empty(strip("registro_ans")).isNull(), col("record_id")
    )
    records = records.withColumn(
        "content", struct("registro_ans", *ATTRIBUTE_COLUMNS, id_if_missing_key)
    )
    distinct_records = records.groupBy("content").agg(
        F.min("record_id").alias("node"), count("*").alias("copies")
    )
    name = normal_form(repair_encoding(col("content.razao_social")))
    normalized = stage(
        distinct_records.select("*", "content.cnpj").select(
            *distinct_records.columns,
            null_if_empty(strip("content.registro_ans")).alias("key"),
            regexp_substr("content.registro_ans", lit("[1-9][0-9]*")).alias(
                "key_number"
            ),
            valid_cnpj_digits("cnpj").alias("tax_id"),
            regexp_substr(extract_digits("cnpj"), lit(_TAX_NUMBER_PATTERN)).alias(
                "tax_number"
            ),
            nullif(null_if_empty(name), lit(PLACEHOLDERS["razao_social"])).alias(
                "name"
            ),
            null_if_empty(normal_form("content.uf")).alias("state"),
            null_if_empty(
                normal_form(repair_encoding(col("content.modalidade")))
            ).alias("kind"),
        )
    )
    linked = _with_connected_component(
        normalized, "node", _build_match_keys(normalized)
    )

    entities = linked.groupBy("component").agg(
        F.min("node").alias("entity_id"),
        F.sum("copies").alias("entity_records"),
        count_distinct("key").alias("entity_keys"),
    )
    resolved = (
        Lookup(entities, "component")
        .join(linked.select("component", "content"))
        .drop("component")
    )
    return Lookup(resolved, "content").join(records).drop("content")


def registry_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity resolution across the registry, its editions and the warehouse's insurer dimension."""

    def read_records(table: str, *id_columns: str) -> DataFrame:
        record_id = concat_ws(
            "/", lit(table), *(col(column).cast("string") for column in id_columns)
        )
        return read_table(spark, data_dir, table).select(
            record_id.alias("record_id"), "registro_ans", *ATTRIBUTE_COLUMNS
        )

    return resolve_entities(
        read_records("registry_rows", "row_no")
        .union(read_records("registry_editions", "edition_date", "row_no"))
        .union(read_records("operadoras", "registro_ans"))
    )


def _build_match_keys(records: DataFrame) -> DataFrame:
    """Return each normalized record's ``node`` with its match key (``tie``) per rule, excluding vetoed keys.

    A rule that includes the name also produces a fuzzy match key, which identifies a cluster of
    similar names. The rule's other fields serve as the blocking key.
    """

    def rule_keys(rule_index: int, rule: MatchRule) -> Column:
        blocking_key = _match_key(
            str(rule_index), *(field for field in rule.fields if field != "name")
        )
        return struct(
            _match_key(str(rule_index), *rule.fields).alias("tie"),
            when(lit("name" in rule.fields), blocking_key).alias("block"),
            (col(rule.veto) if rule.veto else lit(None)).alias("veto"),
        )

    all_keys = records.select(
        "node", "name", inline(array(*starmap(rule_keys, enumerate(MATCH_RULES))))
    )
    exact_keys = all_keys.filter("tie IS NOT NULL")
    name_keys = exact_keys.filter("block IS NOT NULL")
    multi_name_blocks = Lookup(
        name_keys.groupBy("block")
        .agg(expr("min(name) != max(name) AS varies"))
        .filter("varies"),
        "block",
    )
    clusters = cluster_similar_names(
        stage(
            multi_name_blocks.join(name_keys, "semi").select("block", "name").distinct()
        ),
        NAME_SIMILARITY_THRESHOLD,
    )
    fuzzy_keys = (
        Lookup(clusters, "block", "name")
        .join(name_keys)
        .withColumn("tie", _match_key("family", "family"))
    )
    candidate_keys = exact_keys.unionByName(fuzzy_keys.drop("family"))
    vetoed_keys = (
        candidate_keys.groupBy("tie")
        .agg(expr("min(veto) != max(veto) AS is_vetoed"))
        .filter("is_vetoed")
    )
    return Lookup(vetoed_keys, "tie").join(candidate_keys, "anti").select("node", "tie")


def _match_key(prefix: str, *fields: Column | str) -> Column:
    """Concatenate ``prefix`` and ``fields`` into a composite match key, which is null if any field is null."""
    return concat(
        lit(prefix), *(part for field in fields for part in (lit("|"), field))
    )


def _with_connected_component(
    df: DataFrame, node_column: str, match_keys: DataFrame
) -> DataFrame:
    components = connected_components(match_keys).withColumnRenamed("node", node_column)
    return df.join(components, node_column, "left").withColumn(
        "component", coalesce("component", node_column)
    )
