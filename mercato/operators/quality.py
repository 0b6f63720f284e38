"""Declarative data tests.

Each check returns the violating rows (and passes when there are none);
:func:`run_rules` evaluates many checks and reports one row per rule with its
failure count, severity and status. All row-level rules of a table are one
aggregate, so they read the table once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.ids import with_full_ids, with_short_ids

# ---------------------------------------------------------------- checks (violating rows)
def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, *columns: str) -> DataFrame:
    """Keys (no NULL part) seen more than once, with their row counts."""
    keyed = with_short_ids(df.filter(_all_not_null(columns)), *columns)
    repeated = keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1)
    return with_full_ids(repeated, *columns)


def _all_not_null(columns) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-NULL values outside ``values`` (exact, case-sensitive)."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field_: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = with_short_ids(parent.select(F.col(field_).alias("_key")).filter(F.col("_key").isNotNull()), "_key").distinct()
    keyed = with_short_ids(child.filter(F.col(column).isNotNull()).withColumn("_key", F.col(column)), "_key")
    return keyed.join(keys, "_key", "left_anti").select(*child.columns)


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; NULL passes."""
    return df.filter(~F.coalesce(predicate, F.lit(True)))


# ---------------------------------------------------------------- rule sets
@dataclass(frozen=True)
class Rule:
    """One declared test: ``kind`` is not_null, unique, accepted_values,
    relationship, unique_combination or expression."""

    model: str
    column: str
    kind: str
    severity: str = "error"
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None
    expression: Column | None = field(default=None, compare=False)
    name: str | None = None


def row_violation(rule: Rule) -> Column | None:
    """The condition of a violating row, for rules that judge each row alone."""
    column = F.col(rule.column) if rule.kind in ("not_null", "accepted_values") else None
    if rule.kind == "not_null":
        return column.isNull()
    if rule.kind == "accepted_values":
        return column.isNotNull() & ~column.isin(list(rule.values))
    if rule.kind == "expression":
        return ~F.coalesce(rule.expression, F.lit(True))
    return None


def _violations(rule: Rule, tables: dict[str, DataFrame]) -> DataFrame:
    """Violating keys or rows of a rule that compares rows."""
    df = tables[rule.model]
    if rule.kind in ("unique", "unique_combination"):
        return check_unique(df, *[c.strip() for c in rule.column.split(",")])
    if rule.kind == "relationship":
        return check_relationship(df, rule.column, tables[rule.parent], rule.parent_field)
    raise ValueError(f"unknown test kind {rule.kind}")


def _result(position: int, rule: Rule, count: Column) -> Column:
    return F.struct(
        F.lit(position).alias("position"),
        F.lit(rule.model).alias("model"), F.lit(rule.column).alias("column_name"), F.lit(rule.name or rule.kind).alias("test"),
        F.coalesce(count, F.lit(0)).cast("bigint").alias("failures"), F.lit(rule.severity).alias("severity"),
    )


def run_rules(rules: list[Rule], tables: dict[str, DataFrame]) -> DataFrame:
    """Failure count, severity and status (pass, fail or warn) per rule, in
    the order of the rules."""
    alone: dict[str, list[tuple[int, Rule]]] = {}
    parts = []
    for i, rule in enumerate(rules):
        if row_violation(rule) is not None:
            alone.setdefault(rule.model, []).append((i, rule))
        else:
            parts.append(_violations(rule, tables).agg(_result(i, rule, F.count(F.lit(1))).alias("r")).select("r.*"))
    for model, own in alone.items():
        results = F.array(*[_result(i, rule, F.count_if(row_violation(rule))) for i, rule in own])
        parts.append(tables[model].agg(results.alias("results")).select(F.inline("results")))
    return reduce(DataFrame.unionByName, parts).orderBy("position").drop("position").withColumn(
        "status",
        F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail"),
    )


# ---------------------------------------------------------------- named suites
ORDER_STATUSES = ("approved", "delivered", "unavailable", "created", "processing", "canceled", "invoiced", "shipped")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)

# (child table, child column, parent table, parent column) on cleaned tables.
RELATIONSHIPS = (
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Failures per declared relationship between cleaned tables."""
    parts = []
    for child, column, parent, field_ in RELATIONSHIPS:
        bad = check_relationship(tables[child], column, tables[parent], field_)
        parts.append(bad.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.col("failures").cast("bigint"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# (table, key columns) checked for repeated keys on cleaned tables.
KEY_CHECKS = (
    ("customers", ("customer_id",)),
    ("order_headers", ("order_id",)),
    ("products", ("product_id",)),
    ("sellers", ("seller_id",)),
    ("order_reviews", ("review_id",)),
    ("order_items", ("order_id", "order_item_id")),
    ("order_payments", ("order_id", "payment_sequential")),
)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per key check: distinct keys seen more than once and the surplus rows."""
    parts = []
    for table, cols in KEY_CHECKS:
        dup = check_unique(tables[table], *cols)
        parts.append(dup.agg(
            F.count(F.lit(1)).alias("duplicated_keys"),
            F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit(", ".join(cols)).alias("key_columns"),
                 "duplicated_keys", "surplus_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_values_check(orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows per value outside the accepted lists; NULLs pass."""
    checks = (
        (orders, "order_status", ORDER_STATUSES),
        (payments, "payment_type", PAYMENT_TYPES),
        (reviews, "score", REVIEW_SCORES),
    )
    parts = [
        check_accepted_values(df, c, values).groupBy(F.col(c).cast("string").alias("bad_value")).agg(
            F.count(F.lit(1)).alias("rows")
        ).select(F.lit(c).alias("column_name"), "bad_value", "rows")
        for df, c, values in checks
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def source_rules() -> list[Rule]:
    """Not-null and uniqueness tests declared on the raw sources."""
    not_null = [
        ("customers", "customer_id"), ("geolocation", "geolocation_zip_code_prefix"),
        ("geolocation", "geolocation_lat"), ("geolocation", "geolocation_lng"),
        ("order_reviews", "review_id"), ("order_reviews", "order_id"), ("order_reviews", "review_score"),
        ("order_headers", "order_id"), ("order_headers", "customer_id"), ("products", "product_id"),
        ("sellers", "seller_id"),
    ]
    unique = [("customers", "customer_id"), ("order_headers", "order_id"), ("products", "product_id"),
              ("sellers", "seller_id")]
    return [Rule(t, c, "not_null") for t, c in not_null] + [Rule(t, c, "unique") for t, c in unique]


def source_tests(raw_tables: dict[str, DataFrame]) -> DataFrame:
    return run_rules(source_rules(), raw_tables).select(
        F.col("model").alias("table_name"), "column_name", "test", "failures", "status"
    )


def mart_expression_rules() -> list[Rule]:
    c = F.col
    return [
        Rule("order_facts", "total_price", "expression", expression=c("total_price") >= 0,
             name="order_facts total_price >= 0"),
        Rule("order_facts", "total_payment_value", "expression", expression=c("total_payment_value") >= 0,
             name="order_facts total_payment_value >= 0"),
        Rule("order_facts", "review_score", "expression", expression=c("review_score").between(1, 5),
             name="order_facts review_score between 1 and 5"),
        Rule("order_facts", "delivery_days", "expression", severity="warn", expression=c("delivery_days") >= 0,
             name="order_facts delivery_days >= 0"),
        Rule("cohort_retention", "retention_rate", "expression",
             expression=c("retention_rate").between(0, 100),
             name="cohort_retention retention_rate between 0 and 100"),
        Rule("cohort_retention", "retention_rate, churn_rate", "expression",
             expression=F.abs(c("retention_rate") + c("churn_rate") - 100) <= 0.01,
             name="cohort_retention retention_rate + churn_rate = 100"),
        Rule("churn_risk", "churn_risk_score", "expression",
             expression=c("churn_risk_score").between(0, 100),
             name="churn_risk churn_risk_score between 0 and 100"),
    ]


def mart_expression_tests(marts: dict[str, DataFrame]) -> DataFrame:
    return run_rules(mart_expression_rules(), marts).select(
        F.col("test").alias("rule"), "failures", "severity", "status"
    )


def staging_rules() -> list[Rule]:
    """Tests on the cleaned tables: keys, accepted values and relationships."""
    rules = [
        Rule("customers", "customer_id", "not_null"), Rule("customers", "customer_id", "unique"),
        Rule("customers", "customer_unique_id", "not_null"),
        Rule("geolocation", "zip_code", "not_null"), Rule("geolocation", "zip_code", "unique"),
        Rule("order_headers", "order_id", "not_null"), Rule("order_headers", "order_id", "unique"),
        Rule("order_headers", "customer_id", "not_null"),
        Rule("order_headers", "order_status", "accepted_values", values=ORDER_STATUSES),
        Rule("order_items", "order_id", "not_null"),
        Rule("order_items", "order_id, order_item_id", "unique_combination"),
        Rule("order_payments", "order_id", "not_null"),
        Rule("order_payments", "order_id, payment_sequential", "unique_combination"),
        Rule("order_payments", "payment_type", "accepted_values", values=PAYMENT_TYPES),
        Rule("order_reviews", "review_id", "not_null"), Rule("order_reviews", "review_id", "unique"),
        Rule("order_reviews", "score", "accepted_values", values=REVIEW_SCORES),
        Rule("products", "product_id", "not_null"), Rule("products", "product_id", "unique"),
        Rule("sellers", "seller_id", "not_null"), Rule("sellers", "seller_id", "unique"),
    ]
    rules += [
        Rule(child, column, "relationship", parent=parent, parent_field=field_)
        for child, column, parent, field_ in RELATIONSHIPS
    ]
    return rules


def model_rules() -> list[Rule]:
    """Key and segment tests on dimensions and marts."""
    return [
        Rule("customer_dimension", "customer_unique_id", "unique"),
        Rule("customer_dimension", "customer_segment", "accepted_values", values=("prospect", "new", "returning")),
        Rule("product_dimension", "product_id", "unique"),
        Rule("seller_dimension", "seller_id", "unique"),
        Rule("order_facts", "order_id", "unique"),
        Rule("order_facts", "order_key", "not_null"),
        Rule("rfm_segments", "customer_unique_id", "unique"),
        Rule("rfm_segments", "rfm_segment", "accepted_values", values=(
            "Champions", "Cant Lose Them", "Loyal", "Potential Loyalists", "New Customers", "At Risk",
            "Hibernating", "Need Attention")),
        Rule("customer_lifetime_value", "customer_unique_id", "unique"),
        Rule("customer_lifetime_value", "clv_segment", "accepted_values",
             values=("Platinum", "Gold", "Silver", "Bronze")),
        Rule("churn_risk", "churn_risk_segment", "accepted_values", values=("Critical", "High", "Medium", "Low")),
        Rule("cohort_retention", "cohort_month, period_number", "unique_combination"),
        Rule("pareto_products", "pareto_segment", "accepted_values", values=("A", "B", "C")),
        Rule("market_basket", "product_a, product_b", "unique_combination"),
    ] + mart_expression_rules()
