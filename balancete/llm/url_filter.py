"""Allow or block pages by URL without joining them to the rules or the blocklist.

A URL's lookup keys combine its host and parent domains with its path prefixes, limited to the shapes
(domain label count and path length) that occur in the lists. A Bloom filter cascade built over the keys
of all pages gives an exact membership test, so pages aren't shuffled and hot hosts cause no skew.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from balancete.llm.bloom_cascade import (
    DEFAULT_NUM_HASHES,
    build_cascade,
    filter_size_bytes,
    first_level_num_hashes,
    filter_listed_keys,
)
from balancete.llm.expressions import (
    nested_literal,
    seeded_randint,
    let,
    empty_if_null,
    make_struct,
)
from balancete.operators.staging import evaluate_once, stage

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# A key is one of these type markers followed by a host and a path. The greater marker breaks ties between rules.
_ALLOW, _BLOCK, _LISTED = "a", "b", "h"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    return _lower_ascii(regexp_extract(empty_if_null(url), _HOST_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return regexp_extract(empty_if_null(url), _HOST_PATH_PATTERN, 2)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dots, which could otherwise be used to bypass a blocklist."""
    return rtrim(
        regexp_replace(substring_index(host, "@", -1), r":[0-9]*+\z", ""), lit(".")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    cascade_bytes: int = 1 << 26,
) -> DataFrame:
    """Classify pages by ``url``, adding ``host``, ``path``, the matching ``rule`` and ``blocked_host``, and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and all
    subdomains if its path is a prefix of the URL's; a null path counts as empty. The longest match wins,
    and ``block`` wins a tie. If no rule matches, a page is blocked when its host equals or is a subdomain
    of a ``host`` in ``blocked_hosts``, after applying :func:`normalize_host` to both, and is otherwise
    allowed. Entries without a host or a valid verdict are ignored.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Rows are classified
    independently, with no limit on URL length. Existing columns with the output names are overwritten,
    and empty input gives empty output.

    ``pages`` is read more than once and must be deterministic. Lists whose cascade would exceed
    ``cascade_bytes`` are partitioned, and each partition takes one pass over the pages.
    """
    entries = stage(_build_rule_entries(rules, blocked_hosts))
    shapes = entries.groupBy("mark", "labels", "path_chars").count().collect()
    n_entries = sum(shape["count"] for shape in shapes)
    universe_size = pages.count() * len(shapes)
    # The later cascade levels together hold fewer than twice as many keys as the first.
    n_partitions = (
        1
        + filter_size_bytes(
            n_entries,
            first_level_num_hashes(n_entries, universe_size) + 2 * DEFAULT_NUM_HASHES,
        )
        // cascade_bytes
    )

    url = col("url")
    annotated = pages.select(
        struct("*").alias("row"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    annotated = annotated.withColumn("hits", array().cast("array<string>"))
    all_keys = _build_lookup_keys(
        col("host"), col("path"), [shape.asDict() for shape in shapes]
    )
    for partition in range(n_partitions):
        keyed = evaluate_once(
            stage(annotated) if partition else annotated,
            keys=_filter_keys_by_partition(all_keys, partition, n_partitions),
        )
        partition_entries = entries.filter(
            seeded_randint(n_partitions, col("key")) == partition
        )
        cascade = build_cascade(
            partition_entries,
            keyed.select(explode("keys").alias("key")),
            universe_size // n_partitions,
        )
        annotated = keyed.withColumn(
            "hits", concat("hits", filter_listed_keys(col("keys"), cascade))
        ).drop("keys")

    rule_match = _longest_match(col("hits"), _ALLOW, _BLOCK)
    host_match = _longest_match(col("hits"), _LISTED)
    verdict = when(
        coalesce(rule_match.mark, host_match.mark) != _ALLOW, "block"
    ).otherwise("allow")
    row = col("row").withField("host", col("host")).withField("path", col("path"))
    row = (
        row.withField("rule", rule_match.entry)
        .withField("blocked_host", host_match.entry)
        .withField("verdict", verdict)
    )
    return annotated.select(row.alias("row")).select("row.*")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_entries(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    """Return the ``key`` and shape of every valid rule and blocklist entry."""
    marker = when(col("verdict") == "allow", _ALLOW).when(
        col("verdict") == "block", _BLOCK
    )
    entries = rules.select(
        marker.alias("mark"), "host", empty_if_null("path").alias("path")
    )
    if blocked_hosts is not None:
        entries = entries.union(
            blocked_hosts.select(lit(_LISTED), normalize_host(col("host")), lit(""))
        )
    valid_entries = entries.filter(
        "mark IS NOT NULL AND host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    return valid_entries.select(
        concat("mark", _lower_ascii(col("host")), "path").alias("key"),
        "mark",
        size(split("host", r"\.")).alias("labels"),
        length("path").alias("path_chars"),
    )


def _build_lookup_keys(host: Column, path: Column, shapes: list[dict]) -> Column:
    """Build a URL's candidate keys, one for each of the given shapes that could match it."""
    all_shapes = nested_literal(
        shapes, "array<struct<mark: string, labels: int, path_chars: int>>"
    )

    def filter_shapes(url_shape: Column) -> Column:
        return F.filter(
            all_shapes,
            lambda shape: (shape.labels <= url_shape.labels)
            & (shape.path_chars <= url_shape.path_chars),
        )

    def build_key(shape: Column) -> Column:
        hostname = when(shape.mark == _LISTED, normalize_host(host)).otherwise(host)
        domain = call_function("substring_index", hostname, lit("."), -shape.labels)
        return concat(shape.mark, domain, left(path, shape.path_chars))

    return transform(
        let(
            make_struct(labels=size(split(host, r"\.")), path_chars=length(path)),
            filter_shapes,
        ),
        build_key,
    )


def _filter_keys_by_partition(
    keys: Column, partition: int, n_partitions: int
) -> Column:
    return F.filter(keys, lambda key: seeded_randint(n_partitions, key) == partition)


def _longest_match(keys: Column, *markers: str) -> Column:
    """Return the ``mark`` and ``entry`` of the longest key that starts with one of ``markers``, or null."""

    def parse_key(key: Column) -> Column:
        return make_struct(
            size=length(key), mark=left(key, lit(1)), entry=substr(key, lit(2))
        )

    return array_max(
        F.filter(transform(keys, parse_key), lambda key: key.mark.isin(*markers))
    )
