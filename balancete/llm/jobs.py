"""Jobs that run each operator on a full table and return a compact result for validation and comparison."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from balancete.llm import personal_data, secret_scan
from balancete.llm.chat import Budget, format_windows
from balancete.llm.decontamination import flag_contaminated
from balancete.llm.digests import compute_digests_in_memory, compute_digests_streaming
from balancete.llm.expressions import nested_literal, empty_if_null
from balancete.llm.language_model import score_by_context_tree, score_by_word_counts
from balancete.llm.mixing import assign_weights_round_robin, plan_mix, word_count
from balancete.llm.near_duplicates import find_near_duplicate_groups
from balancete.llm.personal_data_examples import generate_synthetic_examples
from balancete.llm.quality import BASE_RULES, evaluate_quality
from balancete.llm.rows import identity
from balancete.llm.secret_examples import (
    generate_synthetic_strings,
    generate_identifiers_from_documents,
)
from balancete.llm.tables import read_documents, read_text_table
from balancete.llm.token_files import read_token_files, write_token_files
from balancete.llm.url_filter import normalize_host, classify_urls, url_host
from balancete.operators.lookup import Lookup
from balancete.operators.staging import stage
from balancete.sinks.outputs import Outputs

URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)
# Hostname keywords that indicate adult, gambling, advertising and spam sites.
BLOCKED_HOST_PATTERN = (
    "(^|[.-])(adult|porn|xxx|casino|poker|bets|ads|pills|spam)([.-]|$)"
)
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to ``tokens`` as compressed token ids, then read them back and return their digests."""
    folder = (Outputs(spark, output_dir).folder / "tokens").uri
    write_token_files(read_text_table(spark, data_dir, "documents"), folder)
    return token_digests(spark, folder)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offset, token count and checksum of each document in a token folder."""
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with round-robin source weights 3, 1, 2 and a budget of 150% of all words."""
    doc_sizes = stage(
        read_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    mix_plan = plan_mix(
        doc_sizes, assign_weights_round_robin(doc_sizes), share=1.5, max_copies=2
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the strict matches."""
    model = _train_pii_model(spark)
    return _compute_span_digests(
        personal_data.find_personal_data(read_documents(spark, data_dir), model),
        personal_data.PII_KINDS,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the unigram and context-tree weighting models, holding out 20% from training."""
    # Use the row identity as the join key, since doc_id may be null or duplicated.
    docs = read_documents(spark, data_dir).select(identity().alias("doc_id"), "text")
    held_out = crc32(col("doc_id.doc_id").cast("string")) % 5 == 1
    unigram_scores = score_by_word_counts(docs, held_out).withColumnRenamed(
        "score", "base_score"
    )
    context_tree_scores = (
        score_by_context_tree(docs, held_out)
        .drop("held_out")
        .dropDuplicates(["doc_id"])
    )
    return unigram_scores.join(context_tree_scores, "doc_id").withColumn(
        "doc_id", col("doc_id.doc_id")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the known-format matches."""
    model = _train_randomness_model(spark, data_dir)
    return _compute_span_digests(
        secret_scan.find_secrets(read_documents(spark, data_dir), model),
        secret_scan.FORMAT_KINDS,
    )


def training_windows(
    spark: SparkSession, data_dir: str, window_tokens: int = 1024
) -> DataFrame:
    """Format conversations into training windows within a token budget, with loss masks."""
    return format_windows(
        read_text_table(spark, data_dir, "conversations"), Budget(window_tokens)
    )


def conversation_digests(turns: DataFrame, row_bytes: int = 1 << 25) -> DataFrame:
    """Format conversations into windows and compute a digest of each conversation from its windows.

    ``turns_sha256`` covers every turn's role and text, each followed by a line feed. ``loss_sha256``
    covers the text selected by the loss masks. Built-in functions hash a conversation as a single row.
    Conversations larger than about ``row_bytes`` are instead streamed through Python window by window,
    with the same result.
    """
    total_bytes = F.sum(
        octet_length(empty_if_null("role")) + octet_length(empty_if_null("text")) + 2
    )
    keyed_turns = turns.select(
        "conv_id", "turn", "role", "text", struct("conv_id").alias("conversation")
    )
    sizes = keyed_turns.groupBy("conversation").agg(total_bytes.alias("bytes"))
    oversized = Lookup(
        sizes.filter(col("bytes") > row_bytes).select("conversation"), "conversation"
    )
    if not oversized.count:
        return compute_digests_in_memory(format_windows(turns))
    in_memory_digests = compute_digests_in_memory(
        format_windows(oversized.join(keyed_turns, "anti"))
    )
    return in_memory_digests.unionByName(
        compute_digests_streaming(format_windows(oversized.join(keyed_turns)))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and the closest match."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_text_table(spark, data_dir, "benchmark")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a blocklist of hosts matching ``BLOCKED_HOST_PATTERN``."""
    pages = read_text_table(spark, data_dir, "pages").select("page_id", "url")
    rules_literal = nested_literal(
        URL_RULES, "array<struct<verdict: string, host: string, path: string>>"
    )
    rules = spark.range(1, numPartitions=1).select(inline(rules_literal))
    hosts = pages.select(normalize_host(url_host(col("url"))).alias("host"))
    blocklist = hosts.filter(col("host").rlike(BLOCKED_HOST_PATTERN)).distinct()
    return classify_urls(pages, rules, blocklist).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base quality metrics, whether it fails a base rule, and whether it passes all rules."""
    evaluated = evaluate_quality(
        read_documents(spark, data_dir), report=QUALITY_METRICS
    )
    base_failed = reduce(or_, (rule.rejects(col) for rule in BASE_RULES))
    return evaluated.select(
        "doc_id", *QUALITY_METRICS, base_failed.alias("base_failed"), "kept"
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace secrets and PII in ``text`` with placeholders, preserving all other columns."""
    docs = read_documents(spark, data_dir).select("text", struct("*").alias("row"))
    # Redact secrets first, since a long run of digits inside one could be mistaken for a card number.
    docs = secret_scan.find_secrets(
        docs, _train_randomness_model(spark, data_dir)
    ).selectExpr("redacted AS text", "row")
    docs = personal_data.find_personal_data(docs, _train_pii_model(spark))
    return docs.select(
        col("row").withField("text", col("redacted")).alias("row")
    ).select("row.*")


JOBS = {
    job.__name__: job
    for job in (
        quality_verdicts,
        near_duplicates,
        benchmark_contamination,
        source_mix,
        token_ids,
        personal_data_spans,
        secret_spans,
        redacted_documents,
        language_model_scores,
        url_verdicts,
        training_windows,
    )
}


def _train_pii_model(spark: SparkSession) -> personal_data.PersonalDataModel:
    return personal_data.train_personal_data_model(generate_synthetic_examples(spark))


def _train_randomness_model(
    spark: SparkSession, data_dir: str
) -> secret_scan.RandomnessModel:
    identifiers = generate_identifiers_from_documents(
        read_text_table(spark, data_dir, "documents")
    )
    return secret_scan.train_randomness_model(
        generate_synthetic_strings(spark), background=identifiers
    )


def _compute_span_digests(scanned_docs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def serialize_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    strict_spans = F.filter("spans", lambda span: span.score.isNull())
    counts = {
        kind: size(strict_spans) - size(array_remove(strict_spans.kind, kind))
        for kind in kinds
    }
    return scanned_docs.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        coalesce(length("redacted"), lit(0)).cast("long").alias("redacted_chars"),
    )
