"""Allow or block URLs by host and path rules, without joining pages and rules.

A rule matches its host and all subdomains if its path is a prefix of the URL's path. Each URL thus
has a few candidate keys: a host suffix and path prefix per rule shape. A Bloom filter cascade over
the keys of all pages determines exactly which keys are rules, and a second cascade determines which
rules block. This lets every task hold rule lists that are far too large to broadcast as text.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from shopstrata.llm import ragged
from shopstrata.llm.bloom_cascade import BloomCascade, build_cascade, fingerprint
from shopstrata.llm.tasks import add_columns, share, temp_column_name

ALLOW, BLOCK = "allow", "block"
# A rule's shape is the pair (number of host labels, path length).
MAX_SHAPES = 10_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class CompiledRules:
    """Rules encoded as two Bloom filter cascades, exact for the pages they were compiled for."""

    shapes: list[tuple[int, int]]
    rules: BloomCascade
    blocking: BloomCascade

    def first_listed(self, key_lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the index of the first matching rule in each fingerprint list, and whether it blocks."""
        keys = key_lists.flatten()
        offsets = ragged.lengths_to_offsets(key_lists.value_lengths().to_numpy())
        match_indices = np.append(np.flatnonzero(self.rules.lists(keys)), len(keys))
        first_match = match_indices[np.searchsorted(match_indices, offsets[:-1])]
        has_rule = first_match < offsets[1:]
        is_blocked = np.zeros(len(key_lists), bool)
        is_blocked[has_rule] = self.blocking.lists(keys.take(first_match[has_rule]))
        return pa.array(first_match - offsets[:-1], mask=~has_rule), is_blocked


def compile_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url"
) -> CompiledRules:
    """Build the cascades for `rules`, which have a host, a path and a verdict (allow or block).

    Hosts are compared with A-Z lower-cased, paths exactly. A null or empty path matches any path,
    and a missing leading slash is added. A rule with a null or empty host or a null verdict is
    ignored; any other unknown verdict is an error. A rule listed with both verdicts blocks.
    """
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    rules = rules.select(
        _lower(col("host")).alias("host"), path.alias("path"), "verdict"
    )
    rules = rules.filter((col("host") != "") & col("verdict").isNotNull())
    is_valid = col("verdict").isin(ALLOW, BLOCK) & ~col("host").contains("/")
    shape_rows = rules.select(
        size(_split_host_labels(col("host"))), length("path"), is_valid
    ).distinct()
    shape_rows = shape_rows.take(MAX_SHAPES + 1)
    if len(shape_rows) > MAX_SHAPES:
        raise ValueError(
            f"The rules have more than {MAX_SHAPES} shapes; apply them in parts."
        )
    if not all(valid for _, _, valid in shape_rows):
        raise ValueError(
            f"A rule needs a host without a slash and {ALLOW} or {BLOCK} as verdict."
        )

    shapes = sorted(
        (num_labels, path_length) for num_labels, path_length, _ in shape_rows
    )
    candidate_keys = pages.select(
        explode(_candidate_rule_keys(col(url_column), shapes)).alias("key")
    )
    rule_key = fingerprint(concat("host", "path"))
    rule_keys = rules.select(rule_key)
    return CompiledRules(
        shapes,
        build_cascade(rule_keys, candidate_keys.select(fingerprint(col("key")))),
        build_cascade(
            rules.filter(col("verdict") == BLOCK).select(rule_key), rule_keys
        ),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add each URL's `host`, `path`, longest matching `rule` and `verdict`; see `compile_rules`.

    The host runs from the first `://` to `/`, `?` or `#`, and the path from there to `?` or `#`.
    Both are empty for a null URL or one without `://`. Ties go to the rule with the longer host.
    If no rule matches, the verdict is `default`. All rows are kept, including duplicates, and
    existing columns with these four names are replaced.
    """
    compiled_rules = compile_rules(pages, rules, url_column)
    rules_bc = share(pages.sparkSession, compiled_rules)
    url = col(url_column)
    keys_column = temp_column_name()
    index_column = temp_column_name()
    blocked_column = temp_column_name()
    classified_pages = add_columns(
        pages.withColumn(keys_column, _candidate_rule_keys(url, compiled_rules.shapes)),
        f"{index_column} int, {blocked_column} boolean",
        lambda key_lists: rules_bc.value.first_listed(key_lists),
        transform(keys_column, fingerprint),
    )
    verdict = (
        when(col(index_column).isNull(), default)
        .when(col(blocked_column), BLOCK)
        .otherwise(ALLOW)
    )
    new_columns = {
        "host": _extract_host(url),
        "path": _path(url),
        "rule": get(keys_column, index_column),
        "verdict": verdict,
    }
    return (
        classified_pages.drop(*new_columns)
        .withColumns(new_columns)
        .drop(keys_column, index_column, blocked_column)
    )


def _candidate_rule_keys(url: Column, shapes: list[tuple[int, int]]) -> Column:
    """Return the rule keys of the given shapes that would match a URL, highest precedence first."""

    def build_keys(url_parts: Column) -> Column:
        labels = url_parts["labels"]
        path = url_parts["path"]

        def build_sortable_key(shape: Column) -> Column:
            host = array_join(F.slice(labels, -shape[0], shape[0]), ".")
            key = concat(host, left(path, shape[1]))
            return struct(length(key), shape[0], key.alias("key"))

        all_shapes = lit([list(shape) for shape in shapes]).cast("array<array<int>>")
        applicable_shapes = F.filter(
            all_shapes, lambda s: (s[0] <= size(labels)) & (s[1] <= length(path))
        )
        return sort_array(transform(applicable_shapes, build_sortable_key), asc=False)[
            "key"
        ]

    # Wrap in a single-element array so that the URL is parsed once rather than once per shape.
    url_parts = struct(
        _split_host_labels(_extract_host(url)).alias("labels"), _path(url).alias("path")
    )
    return transform(array(url_parts), build_keys)[0]


def _extract_host(url: Column) -> Column:
    return _lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1))


def _path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _split_host_labels(host: Column) -> Column:
    return split(host, r"\.")


def _lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
