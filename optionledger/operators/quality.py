"""Data quality reports over the raw inputs and the lookups.

Each report is one or two grouped aggregations; none collects rows to the
driver. Reports over several tables union small per-table results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionledger.functions import text
from optionledger.functions.validation import cost_text_state, sales_quarantine_reason
from optionledger.operators.cleaning import dealt_by_vehicle
from optionledger.operators.reports import times_count
from optionledger.functions.money import zero_sum
from optionledger.schemas import SALES_COLUMNS
from optionledger.settings import UNKNOWN


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def count_rows(df: DataFrame, predicates: dict | None = None) -> DataFrame:
    """All rows and the rows matching each named predicate, counted in one pass (0 on empty input)."""
    predicates = predicates or {}
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        *[F.count_if(condition).cast("bigint").alias(name) for name, condition in predicates.items()],
    )


def duplicate_counts(parts: Sequence[DataFrame], columns: Sequence[str], name: str) -> DataFrame:
    """Rows, distinct rows, repeated groups and rows removed, comparing ``columns``.

    Grouping treats nulls as equal. No row of one part equals a row of another.
    """
    groups = _union([part.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")) for part in parts])
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_groups"),
    ).select(
        F.lit(name).alias("table_name"), "rows", "distinct_rows", "duplicate_groups",
        (F.col("rows") - F.col("distinct_rows")).alias("rows_removed"),
    )


def duplicate_report(sales: DataFrame, costs: DataFrame, lines: DataFrame) -> DataFrame:
    return _union([
        duplicate_counts(dealt_by_vehicle(sales), SALES_COLUMNS, "option_sales"),
        duplicate_counts([costs], costs.columns, "option_costs"),
        duplicate_counts([lines], lines.columns, "vehicle_lines"),
    ])


def null_counts(df: DataFrame, name: str) -> DataFrame:
    """One row per column: its null count and the table's row count."""
    wide = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns],
    )
    long = wide.unpivot("_rows", df.columns, "column_name", "null_count")
    return long.select(
        F.lit(name).alias("table_name"), "column_name", F.col("null_count").cast("bigint"),
        F.col("_rows").alias("rows"),
    )


def null_report(sales: DataFrame, costs: DataFrame, lines: DataFrame) -> DataFrame:
    return _union([
        null_counts(sales, "option_sales"),
        null_counts(costs, "option_costs"),
        null_counts(lines, "vehicle_lines"),
    ])


def column_profile(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """One row per column of a table: its type, the table's row count and the rows where it is not null."""
    types = F.create_map(*[F.lit(v) for f in df.schema.fields for v in (f.name, f.dataType.simpleString())])
    return null_counts(df, name).select(
        F.lit(namespace).alias("namespace"), "table_name", "column_name", F.element_at(types, F.col("column_name")).alias("data_type"),
        F.col("rows").alias("row_count"), (F.col("rows") - F.col("null_count")).alias("filled"))


def text_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per text column: rows, rows with text in it, and different texts, compared exactly.

    Equal texts collapse before the shuffle, so a frequent one does not load a task.
    """
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in df.columns])).alias("cell"))
    per_value = values.groupBy("cell.column_name", F.nullif("cell.value", F.lit("")).alias("value")).agg(
        F.count(F.lit(1)).alias("_n"))
    counted = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("_n"))).alias("filled"),
        F.count("value").alias("distinct_values"))
    # A table without rows still has its columns.
    columns = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return columns.join(counted, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "filled", "distinct_values")])


# Expected columns of each raw input and their types; "number" is a cost text.
EXPECTED_COLUMNS = {
    "option_sales": [("vin", "string"), ("option_quantities", "bigint"), ("option_code", "string"),
                     ("option_desc", "string"), ("model_text", "string"), ("sales_price", "decimal(38,9)")],
    "option_costs": [("model", "string"), ("option_code", "string"), ("option_desc", "string"),
                     ("material_cost", "number")],
    "vehicle_lines": [("nameplate_code", "string"), ("brand", "string"), ("platform", "string"),
                      ("nameplate_display", "string")],
}


def schema_counts(df: DataFrame, name: str, expected: Sequence[tuple[str, str]]) -> DataFrame:
    """Per expected column: present, and how many non-null values fail its type.

    Columns beyond the expected ones are reported too, with every non-null
    value counted as bad.
    """
    present = set(df.columns)
    checks = []
    for column, kind in expected:
        if column not in present:
            checks.append((column, False, F.lit(0)))
            continue
        col = F.col(column)
        actual = df.schema[column].dataType
        if kind == "number":
            bad = F.count_if(cost_text_state(col) == "bad")
        elif kind == "string" or actual.simpleString() == kind:
            bad = F.lit(0)
        else:
            bad = F.count_if(col.isNotNull() & col.try_cast(kind).isNull())
        checks.append((column, True, bad))
    expected_names = {c for c, _ in expected}
    for column in df.columns:
        if column not in expected_names and column not in ("source_file", "extract_date", "ingested_at"):
            checks.append((column, True, F.count_if(F.col(column).isNotNull())))
    wide = df.agg(*[bad.cast("bigint").alias(f"_bad{i}") for i, (_, _, bad) in enumerate(checks)])
    rows = [
        wide.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit(is_present).alias("present"), F.col(f"_bad{i}").alias("bad_values"))
        for i, (column, is_present, _) in enumerate(checks)
    ]
    return _union(rows)


def schema_report(sales: DataFrame, costs: DataFrame, lines: DataFrame) -> DataFrame:
    return _union([
        schema_counts(sales, "option_sales", EXPECTED_COLUMNS["option_sales"]),
        schema_counts(costs, "option_costs", EXPECTED_COLUMNS["option_costs"]),
        schema_counts(lines, "vehicle_lines", EXPECTED_COLUMNS["vehicle_lines"]),
    ])


def model_text_split(sales: DataFrame) -> DataFrame:
    """Each distinct model text (null as one row) with its derived code and name."""
    per_text = sales.groupBy("model_text").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    filled = text.filled("model_text")
    return per_text.select(
        "model_text", filled.alias("filled_text"), text.model_code(filled).alias("model"),
        text.model_name(filled).alias("model_name"), "lines",
    )


def model_text_anomalies(sales: DataFrame) -> DataFrame:
    """Model texts that clean badly, with the issues found."""
    split = model_text_split(sales)
    unknown_model = F.col("model").isin(UNKNOWN, "Unkn")
    unknown_name = F.col("model_name") == UNKNOWN
    white = F.coalesce(F.col("model_text").rlike(r"^\s|\s$"), F.lit(False))
    # The words for a missing code are not keyed in lower case by anyone.
    lower = ~unknown_model & F.col("model").rlike(r"\p{Ll}")
    issues = F.concat_ws(
        ",",
        F.when(unknown_model, F.lit("unknown_model")),
        F.when(unknown_name, F.lit("unknown_name")),
        F.when(white, F.lit("white_space")),
        F.when(lower, F.lit("lower_case")),
    )
    return split.select("model_text", "model", "model_name", issues.alias("issues"), "lines").where(
        F.col("issues") != ""
    )


def option_desc_variants(deduped: DataFrame) -> DataFrame:
    """Option codes sold under two or more descriptions, with the most common one."""
    per_desc = deduped.where(F.col("option_code").isNotNull()).groupBy(
        "option_code", text.filled("option_desc").alias("option_desc")
    ).agg(F.count(F.lit(1)).alias("_n"))
    per_code = per_desc.groupBy("option_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("variants"),
        F.sum("_n").cast("bigint").alias("lines"),
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("option_desc").alias("desc"))).alias("_top"),
    )
    return per_code.where(F.col("variants") >= 2).select(
        "option_code", "variants", "lines", F.col("_top.desc").alias("top_desc")
    )


def option_code_counts(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Distinct option codes sold against those with cost rows (all rows, valid or not)."""
    sold = sales.where(F.col("option_code").isNotNull()).groupBy("option_code").agg(
        F.count(F.lit(1)).alias("_lines"))
    priced = costs.where(F.col("option_code").isNotNull()).select("option_code").distinct().withColumn(
        "_cost", F.lit(True))
    both = sold.join(priced, "option_code", "full_outer")
    in_sales = F.col("_lines").isNotNull()
    in_costs = F.col("_cost").isNotNull()
    return both.agg(
        F.count_if(in_sales).cast("bigint").alias("sales_codes"),
        F.count_if(in_costs).cast("bigint").alias("cost_codes"),
        F.count_if(in_sales & in_costs).cast("bigint").alias("both"),
        F.count_if(in_sales & ~in_costs).cast("bigint").alias("sales_only"),
        F.count_if(in_costs & ~in_sales).cast("bigint").alias("costs_only"),
        F.coalesce(F.sum(F.when(in_sales & ~in_costs, F.col("_lines"))), F.lit(0)).cast("bigint").alias(
            "sales_only_lines"),
    )


def lookup_key_conflicts(clean_options: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Keys repeated in either lookup, with their row and distinct-row counts."""

    def conflicts(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
        rows = df.where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
        per_row = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
        return per_row.groupBy(*keys).agg(
            F.sum("_n").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        ).where(F.col("row_count") >= 2)

    options = conflicts(clean_options, ["model", "option_code"],
                        ["model", "option_code", "option_desc", "material_cost"])
    lines = conflicts(clean_lines, ["nameplate_code"],
                      ["nameplate_code", "brand", "platform", "nameplate_display"])
    return _union([
        options.select(F.lit("options").alias("lookup"), "model", "option_code", "row_count", "distinct_rows"),
        lines.select(F.lit("vehicle_lines").alias("lookup"), F.col("nameplate_code").alias("model"),
                     F.lit(None).cast("string").alias("option_code"), "row_count", "distinct_rows"),
    ])


def cost_join_fanout(priced: DataFrame, clean_options: DataFrame) -> DataFrame:
    """Priced lines that match two or more cost rows, and the revenue they repeat."""
    per_key = clean_options.where(F.col("model").isNotNull() & F.col("option_code").isNotNull()).groupBy(
        "model", "option_code"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        F.count_distinct("material_cost").cast("bigint").alias("distinct_costs"),
    ).where(F.col("matches") >= 2)
    joined = priced.join(per_key, ["model", "option_code"], "inner")
    return joined.select(
        "vin", "option_code", "option_desc", "model", "model_name", "net_sales_price", "matches",
        "distinct_costs", times_count(F.col("net_sales_price"), F.col("matches") - 1).alias("extra_revenue"),
    )


def unmatched_models(priced: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Models of priced lines with no vehicle line, and the revenue they carry."""
    codes = raw_lines.where(F.col("nameplate_code").isNotNull()).select(
        F.col("nameplate_code").alias("model")).distinct()
    missing = priced.join(codes, "model", "left_anti")
    return missing.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        zero_sum("net_sales_price").alias("revenue"),
    )


def vehicle_line_fanout(costed: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Models whose code appears on two or more vehicle lines, and the rows that repeats."""
    repeated = raw_lines.where(F.col("nameplate_code").isNotNull()).groupBy(
        F.col("nameplate_code").alias("model")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("matches")).where(F.col("matches") >= 2)
    per_model = costed.join(repeated, "model", "left_semi").groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        zero_sum("net_sales_price").alias("_revenue"),
    )
    joined = per_model.join(repeated, "model", "inner")
    return joined.select(
        "model", "matches", "lines", (F.col("lines") * (F.col("matches") - 1)).cast("bigint").alias("extra_rows"),
        times_count(F.col("_revenue"), F.col("matches") - 1).alias("extra_revenue"),
    )


def sales_validation(sales: DataFrame) -> DataFrame:
    """Every sales line with its six columns, landing file and first quarantine reason."""
    return sales.select(*SALES_COLUMNS, "source_file", sales_quarantine_reason().alias("reason"))


__all__ = [
    "count_rows", "duplicate_report", "null_report", "schema_report", "model_text_split", "model_text_anomalies",
    "option_desc_variants", "option_code_counts", "lookup_key_conflicts", "cost_join_fanout",
    "unmatched_models", "vehicle_line_fanout", "sales_validation",
]
