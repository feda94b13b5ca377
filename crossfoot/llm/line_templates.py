"""Remove boilerplate lines whose template recurs across documents, using only Spark SQL functions.

Lines are parsed like log messages, with a fixed-depth tree (based on He et al., "Drain", 2017):

1. Split each line on whitespace. Mask tokens that contain a digit as variable fields, `<*>`.
2. Assign the line to a leaf by its token count and then its leading tokens.
3. Within the leaf, a line's core is the top `similarity` fraction of its fields by support. A field
   with less than half the core's support varies among lines that share the core, so it is also
   masked as `<*>`. A line whose core appears in no other text has no template.
4. The more constant tokens a template has, the fewer texts it needs to count as recurring, down to two.

Step 3 uses counts instead of Drain's sequential merging, so it can run in parallel and the result is
independent of row order. Leaves, lines and texts are identified by 64-bit hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crossfoot.functions.evaluation import let, evaluate_once
from crossfoot.operators.joins import lookup
from crossfoot.operators.key_filter import KeyBloomFilter
from crossfoot.operators.lineage import checkpoint
from crossfoot.schemas import unique_column_name
from crossfoot.session import get_shuffle_partitions

WILDCARD = "<*>"

# Leaves with more lines are treated as skewed and aggregated across tasks. This affects performance, not results.
_CROWDED_LEAF = 200


@dataclass(frozen=True)
class TreeSettings:
    """Line parsing settings and thresholds for recurring templates.

    Attributes:
        min_documents: a template in at least this many distinct texts is removed from all of them, regardless of
            length. Exact duplicates count once, so a heavily duplicated document is not emptied before
            deduplication can keep one copy.
        leading_tokens: the number of tree levels below the token count.
        similarity: the fraction of its fields that a line must share with its template.
        repeated_tokens: a template in fewer than `min_documents` texts (but at least two) is recurring if its
            constant token count times its text count reaches this threshold. It may be prose shared by
            near-duplicates, so it is retained in the text with the smallest `doc_id`.
    """

    min_documents: int = 10
    leading_tokens: int = 2
    similarity: float = 0.6
    repeated_tokens: int = 20

    @property
    def least_documents(self) -> int:
        """The minimum number of distinct texts required for even the longest templates."""
        return min(2, self.min_documents)


def drop_recurring_lines(
    docs: DataFrame,
    settings: TreeSettings = TreeSettings(),
    count_column: str = "dropped_lines",
) -> DataFrame:
    """Remove lines matching `find_recurring_templates` from `text`, and add or replace `count_column` with their count.

    Lines are split on line feeds; the remaining lines keep their content and order. Blank lines, lines with
    only variable fields, and repeats within a single document are kept. All rows are preserved, even with
    a null or duplicate `doc_id`. A null text stays null, and a text with all lines removed becomes empty.
    A template in fewer than `min_documents` texts is retained in the first text and its exact duplicates.
    """
    lines, _ = _parse_templates(docs, settings)
    recurring = checkpoint(
        _aggregate_recurring_templates(lines, settings).select("template_id", "keeper")
    )
    join_key = unique_column_name(docs, "_document")
    dropped_column = unique_column_name(docs, "_dropped")
    lines_to_drop = (
        lookup(lines, recurring, "template_id", "inner")
        .filter(~col("digest").eqNullSafe(col("keeper")))
        .groupBy(struct("doc_id", "digest").alias(join_key))
        .agg(collect_set("line_no").alias(dropped_column))
    )
    keyed_docs = docs.withColumn(
        join_key, struct("doc_id", xxhash64("text").alias("digest"))
    )
    cleaned = when(col(dropped_column).isNull(), col("text")).otherwise(
        _remove_lines(col("text"), col(dropped_column))
    )
    return (
        lookup(keyed_docs, checkpoint(lines_to_drop), join_key)
        .withColumns(
            {
                "text": cleaned,
                count_column: coalesce(array_size(dropped_column), lit(0)).cast("long"),
            }
        )
        .drop(join_key, dropped_column)
    )


def find_recurring_templates(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return one row per recurring `template` in `docs` (doc_id, text), with its distinct text count as `documents`."""
    lines, templates = _parse_templates(docs, settings)
    return templates.join(
        _aggregate_recurring_templates(lines, settings), "template_id"
    ).select("template", "documents")


def _parse_templates(
    docs: DataFrame, settings: TreeSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the lines that have a template and the distinct templates, with `template_id` as the join key."""
    lines = _lines(docs, settings)
    # A template cannot have more documents or tokens than its leaf, so most prose is pruned by leaf hash alone.
    leaves = lines.groupBy("leaf", array_size("tokens").alias("size"))
    leaves = leaves.agg(
        count_distinct("digest").alias("documents"), count("*").alias("lines")
    )
    frequent_leaves = checkpoint(
        leaves.filter(_is_recurring(col("size"), settings)).select("leaf", "lines")
    )
    candidates = checkpoint(
        KeyBloomFilter(frequent_leaves, ["leaf"])
        .candidates(lines)
        .select(
            "doc_id",
            "digest",
            "line_no",
            "leaf",
            evaluate_once(_mask_numeric_tokens(col("tokens"))).alias("shape"),
        )
        .withColumn("shape_id", xxhash64("shape"))
    )
    skew_filter = KeyBloomFilter(
        frequent_leaves.filter(col("lines") > _CROWDED_LEAF), ["leaf"]
    )
    small_leaf_templates = _derive_templates(
        _count_support_per_task(skew_filter.others(candidates), settings), settings
    )
    skewed_leaf_templates = _derive_templates(
        _count_support_across_tasks(skew_filter.candidates(candidates), settings),
        settings,
    )
    templates = checkpoint(small_leaf_templates.union(skewed_leaf_templates))
    parsed_lines = checkpoint(
        lookup(
            candidates.drop("leaf", "shape"),
            templates.drop("template"),
            "shape_id",
            "inner",
        ).drop("shape_id")
    )
    return parsed_lines, templates.select("template_id", "template").distinct()


def _lines(docs: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return one row per non-blank line: doc_id, digest (hash of the full text), line_no, tokens and leaf."""
    tokens = col("tokens")
    return (
        docs.select("doc_id", "text", evaluate_once(xxhash64("text")).alias("digest"))
        .select(
            "doc_id",
            "digest",
            posexplode_outer(split("text", "\n")).alias("line_no", "line"),
        )
        .select(
            "doc_id",
            "digest",
            "line_no",
            evaluate_once(array_remove(split("line", r"\s"), "")).alias("tokens"),
        )
        .filter(array_size(tokens) > 0)
        .withColumn(
            "leaf",
            xxhash64(
                array_size(tokens),
                _mask_numeric_tokens(F.slice(tokens, 1, settings.leading_tokens)),
            ),
        )
    )


def _mask_numeric_tokens(tokens: Column) -> Column:
    """Join tokens with spaces, replacing each token that contains a digit with a wildcard."""
    return regexp_replace(
        array_join(tokens, " "), r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD
    )


def _is_recurring(token_count: Column, settings: TreeSettings) -> Column:
    doc_count = col("documents")
    is_long_enough = (doc_count >= settings.least_documents) & (
        doc_count * token_count >= settings.repeated_tokens
    )
    return (doc_count >= settings.min_documents) | is_long_enough


def _aggregate_recurring_templates(
    lines: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Return each recurring template_id, its `documents` count and `keeper` (the retaining text's digest, or null)."""
    sort_key = struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "digest")
    retained_digest = when(
        col("documents") < settings.min_documents, col("first.digest")
    )
    return (
        lines.groupBy("template_id", "constants")
        .agg(
            count_distinct("digest").alias("documents"), F.min(sort_key).alias("first")
        )
        .filter(_is_recurring(col("constants"), settings))
        .select("template_id", "documents", retained_digest.alias("keeper"))
    )


def _count_masked_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("shape_id", "leaf", "shape").agg(
        count_distinct("digest").alias("weight")
    )


def _explode_fields(masked_lines: DataFrame) -> DataFrame:
    return (
        masked_lines.select(
            "shape_id",
            "leaf",
            "weight",
            evaluate_once(split("shape", " ")).alias("tokens"),
        )
        .withColumn("size", array_size("tokens"))
        .select(
            "shape_id",
            "leaf",
            "weight",
            "size",
            posexplode("tokens").alias("place", "token"),
        )
        .withColumn("field", xxhash64("leaf", "place", "token"))
    )


def _count_support_per_task(lines: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each distinct masked line's shared fields with their `support`. Shuffles by leaf rather than by field."""
    fields = _explode_fields(
        _count_masked_lines(
            lines.repartition(get_shuffle_partitions(lines.sparkSession), "leaf")
        )
    )
    fields_with_support = fields.withColumn(
        "support", F.sum("weight").over(Window.partitionBy("field", "leaf"))
    )
    return fields_with_support.filter(col("support") >= settings.least_documents)


def _count_support_across_tasks(lines: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute the same result as `_count_support_per_task` for leaves of any size."""
    fields = _explode_fields(checkpoint(_count_masked_lines(lines)))
    supports = fields.groupBy("field").agg(F.sum("weight").alias("support"))
    return lookup(
        fields,
        checkpoint(supports.filter(col("support") >= settings.least_documents)),
        "field",
        "inner",
    )


def _derive_templates(fields: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return shape_id, template, constants and template_id for each distinct masked line that has a template."""
    size = col("size")
    shared_fields = col("shared")
    core_support = col("core_support")
    core_size = ceil(F.round(size * settings.similarity, 6)).cast("int")
    # Rare fields must not split a common template into rare ones.
    min_support = when(
        core_support >= settings.min_documents, settings.min_documents
    ).otherwise(settings.least_documents)
    constant_fields = F.filter(
        shared_fields,
        lambda field: (2 * field["support"] > core_support)
        & (field["support"] >= min_support),
    )
    return (
        fields.groupBy("shape_id", "leaf", "size")
        .agg(
            sort_array(
                collect_list(struct("support", "place", "token")), asc=False
            ).alias("shared")
        )
        .withColumn("core_support", get(shared_fields, core_size - 1)["support"])
        .filter(core_support.isNotNull())
        .select(
            "shape_id",
            evaluate_once(_wildcards_except(size, constant_fields)).alias("template"),
        )
        .withColumn("constants", array_size(array_remove("template", WILDCARD)))
        .filter(col("constants") > 0)
        .withColumn("template", array_join("template", " "))
        .withColumn("template_id", xxhash64("template"))
    )


def _array_indices(values: Column) -> Column:
    return sequence(lit(0), array_size(values) - 1)


def _wildcards_except(size: Column, fields: Column) -> Column:
    # Merge by sorting to avoid quadratic cost on lines with thousands of tokens.
    def make_field(position: Column, token: Column) -> Column:
        return struct(position.alias("place"), token.alias("token"))

    constant_fields = transform(
        fields, lambda field: make_field(field["place"], field["token"])
    )
    wildcard_positions = array_except(sequence(lit(0), size - 1), fields["place"])
    wildcard_fields = transform(
        wildcard_positions, lambda position: make_field(position, lit(WILDCARD))
    )
    return sort_array(concat(constant_fields, wildcard_fields))["token"]


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        return array_join(
            transform(
                array_except(_array_indices(lines), line_numbers), lambda i: lines[i]
            ),
            "\n",
        )

    return let(split(text, "\n"), join_remaining_lines)
