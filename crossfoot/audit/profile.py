"""Journal profiling: column statistics, export completeness and posting timeliness."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    bit_get,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    explode,
    expr,
    get,
    grouping,
    inline,
    isnotnull,
    last_day,
    length,
    lit,
    month,
    sequence,
    struct,
    transform,
    when,
)

from crossfoot.defaults import YEAR
from crossfoot.functions.dates import (
    iso_day,
    parse_date_candidates,
    utc_day,
    format_year,
)
from crossfoot.functions.money import zero_if_null, total
from crossfoot.functions.text import is_blank
from crossfoot.migration.balances import filter_with_transaction_id
from crossfoot.migration.transform import in_year, with_day
from crossfoot.operators.ordering import quantile_position, with_next_key
from crossfoot.schemas import TOTAL_TYPE


def profile_columns(table: DataFrame) -> DataFrame:
    """Compute exact column statistics in one scan: nulls, distinct values, top value frequency and string lengths.

    `blank_count` and `max_length` are null for non-string columns.
    """
    string_cols = [name for name, dtype in table.dtypes if dtype == "string"]
    # In each grouping set all other columns are null, so coalesce returns the grouped column's value.
    string_value = coalesce(*string_cols, lit(None).cast("string"))
    is_null = coalesce(
        *(when(isnotnull(name), False) for name in table.columns), lit(True)
    )
    grouping_col = coalesce(
        *(when(grouping(name) == 0, name) for name in table.columns)
    )
    column_stats = (
        table.groupingSets([[name] for name in table.columns], *table.columns)
        .agg(grouping_col.alias("column_name"), count("*").alias("_rows"))
        .groupBy("column_name")
        .agg(
            F.sum("_rows").alias("row_count"),
            total("_rows", is_null).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(~is_null, col("_rows"))).alias("top_count"),
            total("_rows", is_blank(string_value)).alias("blank_count"),
            F.max(length(string_value)).alias("max_length"),
        )
    )
    column_names = table.sparkSession.range(1).select(
        explode(lit(table.columns)).alias("column_name")
    )
    return column_names.join(column_stats, "column_name", "left").select(
        "column_name",
        *(
            zero_if_null(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count", "top_count")
        ),
        when(col("column_name").isin(string_cols), zero_if_null("blank_count")).alias(
            "blank_count"
        ),
        "max_length",
    )


def _count_raw_dates(journal: DataFrame) -> DataFrame:
    return journal.groupBy(col("transaction_date").alias("raw_date")).agg(
        count("*").alias("line_count")
    )


def profile_date_parsing(journal: DataFrame, year: int = YEAR) -> DataFrame:
    """Return each distinct raw date string with its parsed date and line count."""
    return (
        _count_raw_dates(journal)
        .withColumn("day", iso_day(col("raw_date")))
        .select(
            "raw_date",
            col("day").alias("normalized_date"),
            format_year("day").alias("year_text"),
            in_year(year).alias("in_year"),
            "line_count",
        )
    )


def recover_dates(journal: DataFrame) -> DataFrame:
    """Return each distinct date string that fails strict parsing, parsed with the first matching fallback format."""
    raw_date = col("transaction_date")
    dates_by_format = parse_date_candidates(col("raw_date"))
    candidates = array(
        *(
            struct(day.alias("day"), lit(fmt).alias("form"))
            for fmt, day in dates_by_format.items()
        )
    )
    return (
        _count_raw_dates(
            journal.filter(raw_date.isNotNull() & iso_day(raw_date).isNull())
        )
        .withColumn(
            "reading",
            get(
                F.filter(candidates, lambda candidate: candidate["day"].isNotNull()), 0
            ),
        )
        .selectExpr(
            "raw_date",
            "reading.day AS recovered_date",
            "reading.form AS matched_form",
            "line_count",
        )
    )


def find_id_gaps(journal: DataFrame) -> DataFrame:
    """Return every maximal range of missing transaction ids between the minimum and maximum id.

    Ids are packed into 64-bit bitmaps before the shuffle, so a dense sequence is sorted at 1/64 of its size.
    """
    bitmaps = (
        filter_with_transaction_id(journal)
        .groupBy(col("transaction_id").bitwiseAND(-64).alias("base"))
        .agg(expr("bit_or(shiftleft(1L, int(transaction_id & 63)))").alias("bits"))
    )
    offsets = F.filter(
        sequence(lit(0), lit(63)), lambda offset: bit_get("bits", offset) == 1
    )
    ids = transform(offsets, lambda offset: col("base") + offset)
    return (
        with_next_key(bitmaps.withColumn("first_id", ids[0]), [], "first_id", "next_id")
        .withColumn("id", ids)
        .withColumn("following", array_append(F.slice("id", 2, 63), col("next_id")))
        .select(inline(arrays_zip("id", "following")))
        .filter("id < following - 1")
        .selectExpr(
            "id + 1 AS gap_start",
            "following - 1 AS gap_end",
            "following - 1 - id AS missing_count",
        )
    )


def compute_posting_lags(journal: DataFrame, year: int = YEAR) -> DataFrame:
    """Summarize the lag in days from business date to posting date, per source system and month.

    `late_lines` and `late_amount` cover lines posted after month end. The quantiles are exact,
    computed from a histogram of lags in whole days.
    """
    group_keys = ["source_system", "month"]
    is_late = col("posted_on") > last_day("day")
    window = Window.partitionBy(*group_keys)

    def lag_quantile(quantile: Fraction) -> Column:
        return F.min(
            when(col("reached") >= quantile_position(col("all"), quantile), col("lag"))
        )

    return (
        with_day(journal.filter(isnotnull("posted_at")))
        .filter(in_year(year))
        .withColumn("posted_on", utc_day("posted_at"))
        .groupBy(
            "source_system",
            month("day").alias("month"),
            date_diff("posted_on", "day").alias("lag"),
        )
        .agg(
            count("*").alias("lines"),
            count_if(is_late).alias("late_lines"),
            total(F.abs("amount"), is_late).alias("late_amount"),
        )
        .withColumns(
            {
                "all": F.sum("lines").over(window),
                "reached": F.sum("lines").over(window.orderBy("lag")),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("lines").alias("line_count"),
            lag_quantile(Fraction(1, 2)).alias("median_lag"),
            lag_quantile(Fraction(95, 100)).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
            F.sum("late_lines").alias("late_lines"),
            F.sum("late_amount").cast(TOTAL_TYPE).alias("late_amount"),
        )
    )
