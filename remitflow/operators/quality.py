"""Data-quality checks on the landed tables and the marts.

The row-level checks (``check_*``) return the offending rows, so an empty
result is a pass and a non-empty one shows what to fix. The reports count
failures instead: every rule on one relation is evaluated in a single
aggregate pass over it (``count_if`` per rule), and only uniqueness needs its
own grouping.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.money import money_sum
from remitflow.operators import customers
from remitflow.operators.customers import SEGMENTS

SCORES = (1, 2, 3, 4, 5)
RECONCILE_TOLERANCE = 0.01


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` that occur more than once, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Values of ``col`` outside ``values``, with counts; nulls pass."""
    c = F.col(col)
    return (df.where(c.isNotNull() & ~c.isin(*values)).groupBy(col)
              .agg(F.count(F.lit(1)).alias("n_rows")))


def _outside(c: Column, lo=None, hi=None) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return c.isNotNull() & cond


def check_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows where ``col`` lies outside the inclusive bounds; nulls pass."""
    return df.where(_outside(F.col(col), lo, hi))


def check_reconciles(staged: DataFrame, rfm: DataFrame,
                     tolerance: float = RECONCILE_TOLERANCE) -> DataFrame:
    """One row (``staging_v``, ``mart_v``) when the totals differ by more than ``tolerance``.

    Both totals are exact pence sums; an empty side counts as 0 so it fails
    against a non-empty one. The staged total is a scalar subquery.
    """
    staging_v = F.coalesce(staged.select(money_sum(F.col("send_amount_gbp"))).scalar(), F.lit(0.0))
    totals = rfm.agg(F.coalesce(money_sum(F.col("monetary_gbp")), F.lit(0.0)).alias("mart_v"))
    out = totals.select(staging_v.alias("staging_v"), F.col("mart_v"))
    return out.where(F.abs(F.col("staging_v") - F.col("mart_v")) > F.lit(tolerance))


@dataclass(frozen=True)
class Rule:
    """One declared test: relation, column, kind and its parameters."""

    relation: str
    column: str
    kind: str
    values: tuple = ()
    lo: float | None = None
    hi: float | None = None

    @property
    def name(self) -> str:
        return f"{self.relation}.{self.column}.{self.kind}"


def not_null(relation: str, column: str) -> Rule:
    return Rule(relation, column, "not_null")


def unique(relation: str, column: str) -> Rule:
    return Rule(relation, column, "unique")


def accepted_values(relation: str, column: str, values: Sequence) -> Rule:
    return Rule(relation, column, "accepted_values", tuple(values))


def accepted_range(relation: str, column: str, lo=None, hi=None) -> Rule:
    return Rule(relation, column, "accepted_range", (), lo, hi)


def failure_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(test, failures) for each rule on one relation.

    Null, range and value rules share one aggregate pass; failures count
    rows, except that value rules count distinct failing values. Each unique
    rule adds one grouping on its column and counts repeated values.
    """
    pass_rules = [r for r in rules if r.kind != "unique"]
    parts = []
    if pass_rules:
        aggs = []
        for i, r in enumerate(pass_rules):
            c = F.col(r.column)
            if r.kind == "not_null":
                agg = F.count_if(c.isNull())
            elif r.kind == "accepted_range":
                agg = F.count_if(_outside(c, r.lo, r.hi))
            elif r.kind == "accepted_values":
                agg = F.count_distinct(F.when(c.isNotNull() & ~c.isin(*r.values), c))
            else:
                raise ValueError(f"unknown rule kind {r.kind}")
            aggs.append(agg.cast("long").alias(f"r{i}"))
        wide = df.agg(*aggs)
        stacked = F.array(*[F.struct(F.lit(r.name).alias("test"), F.col(f"r{i}").alias("failures"))
                            for i, r in enumerate(pass_rules)])
        parts.append(wide.select(F.inline(stacked)))
    for r in rules:
        if r.kind == "unique":
            repeats = check_unique(df, r.column).agg(F.count(F.lit(1)).cast("long").alias("failures"))
            parts.append(repeats.select(F.lit(r.name).alias("test"), "failures"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def with_passed(counts: DataFrame) -> DataFrame:
    return counts.select("test", "failures", (F.col("failures") == 0).alias("passed"))


# The declared tests, per relation name.
FACT_RULES = [not_null("fct_transfers", c)
              for c in ("transfer_id", "customer_id", "send_amount_gbp", "corridor")]
CORRIDOR_DIM_RULES = [not_null("dim_corridor", "corridor"), unique("dim_corridor", "corridor")]
FX_DIM_RULES = [not_null("dim_fx", "currency"), unique("dim_fx", "currency")]
RFM_RULES = [
    not_null("dim_customer_rfm", "customer_id"), unique("dim_customer_rfm", "customer_id"),
    accepted_values("dim_customer_rfm", "r_score", SCORES),
    accepted_values("dim_customer_rfm", "f_score", SCORES),
    accepted_values("dim_customer_rfm", "m_score", SCORES),
    not_null("dim_customer_rfm", "rfm_segment"),
    accepted_values("dim_customer_rfm", "rfm_segment", SEGMENTS),
    not_null("dim_customer_rfm", "top_currency"),
    accepted_range("dim_customer_rfm", "monetary_gbp", lo=0),
]
CONCENTRATION_RULES = [accepted_range("fct_volume_concentration", c, 0, 100)
                       for c in ("top_1pct_volume_share", "top_5pct_volume_share",
                                 "top_10pct_volume_share")]
CORRIDOR_SUMMARY_RULES = [
    not_null("fct_corridor_summary", "corridor"), unique("fct_corridor_summary", "corridor"),
    accepted_range("fct_corridor_summary", "n_transfers", lo=1),
    accepted_range("fct_corridor_summary", "total_volume_gbp", lo=0),
]
DAY_OF_MONTH_RULES = [not_null("fct_seasonality_day_of_month", "day_of_month"),
                      accepted_range("fct_seasonality_day_of_month", "day_of_month", 1, 31)]
WEEKDAY_RULES = [not_null("fct_seasonality_weekday", "iso_dow"),
                 accepted_range("fct_seasonality_weekday", "iso_dow", 1, 7),
                 not_null("fct_seasonality_weekday", "day_name")]
RECONCILE_TEST = "assert_monetary_reconciles"


def quality_report(transfers: DataFrame, tariffs: DataFrame, fx: DataFrame, staged: DataFrame,
                   rfm: DataFrame, concentration: DataFrame, corridor_summary: DataFrame,
                   day_of_month: DataFrame, weekday: DataFrame) -> DataFrame:
    """Failure count of each of the 30 declared tests, with a pass flag."""
    parts = [
        failure_counts(transfers, FACT_RULES),
        failure_counts(tariffs, CORRIDOR_DIM_RULES),
        failure_counts(fx, FX_DIM_RULES),
        failure_counts(rfm, RFM_RULES),
        failure_counts(concentration, CONCENTRATION_RULES),
        failure_counts(corridor_summary, CORRIDOR_SUMMARY_RULES),
        failure_counts(day_of_month, DAY_OF_MONTH_RULES),
        failure_counts(weekday, WEEKDAY_RULES),
        check_reconciles(staged, rfm).agg(F.count(F.lit(1)).cast("long").alias("failures"))
                                     .select(F.lit(RECONCILE_TEST).alias("test"), "failures"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return with_passed(out)


def transfers_not_null(transfers: DataFrame) -> DataFrame:
    """Null counts for the four fact columns that must be filled."""
    counts = failure_counts(transfers, FACT_RULES)
    return counts.select(F.split(F.col("test"), r"\.").getItem(1).alias("column_name"),
                         F.col("failures").alias("failing_rows"))


def dimension_key_checks(tariffs: DataFrame, fx: DataFrame) -> DataFrame:
    """Not-null and unique key checks on the corridor and currency dimensions."""
    def named(df, table, column):
        counts = failure_counts(df, [not_null(table, column), unique(table, column)])
        return counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             F.split(F.col("test"), r"\.").getItem(2).alias("test"), "failures")
    return named(tariffs, "tariffs", "corridor").unionByName(named(fx, "fx_rates", "currency"))


def rfm_accepted_values(rfm: DataFrame) -> DataFrame:
    """Scores outside 1-5 and unknown segment names, with row counts; nulls pass.

    One pass over the scored senders: only failing values are fanned out and counted.
    """
    accepted = {"r_score": SCORES, "f_score": SCORES, "m_score": SCORES, "rfm_segment": SEGMENTS}
    failing = [F.when(~F.col(name).isin(*values), F.struct(
        F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")))
        for name, values in accepted.items()]
    return (rfm.select(F.inline(F.filter(F.array(*failing), lambda found: found.isNotNull())))
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("n_rows")))


def mart_range_checks(rfm: DataFrame, concentration: DataFrame, corridor_summary: DataFrame,
                      day_of_month: DataFrame, weekday: DataFrame) -> DataFrame:
    """Failing row counts of the eight declared range rules on the marts."""
    checks = [
        (rfm, "customer_rfm", [accepted_range("customer_rfm", "monetary_gbp", lo=0)]),
        (concentration, "volume_concentration",
         [accepted_range("volume_concentration", c, 0, 100)
          for c in ("top_1pct_volume_share", "top_5pct_volume_share", "top_10pct_volume_share")]),
        (corridor_summary, "corridor_summary",
         [accepted_range("corridor_summary", "n_transfers", lo=1),
          accepted_range("corridor_summary", "total_volume_gbp", lo=0)]),
        (day_of_month, "seasonality_day_of_month",
         [accepted_range("seasonality_day_of_month", "day_of_month", 1, 31)]),
        (weekday, "seasonality_weekday", [accepted_range("seasonality_weekday", "iso_dow", 1, 7)]),
    ]
    parts = []
    for df, model, rules in checks:
        counts = failure_counts(df, rules)
        parts.append(counts.select(F.lit(model).alias("model"),
                                   F.split(F.col("test"), r"\.").getItem(1).alias("column_name"),
                                   F.col("failures").alias("failing_rows")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reconcile_volume(staged: DataFrame, rfm: DataFrame) -> DataFrame:
    """Staged total against the customer mart total; a row only on a mismatch."""
    return check_reconciles(staged, rfm)


def _sql_imports():
    from remitflow.operators.concentration import VOLUME_CONCENTRATION_SQL
    from remitflow.operators.customers import CUSTOMER_METRICS_SQL
    from remitflow.operators.marts import (
        CORRIDOR_SUMMARY_SQL, SEASONALITY_DAY_OF_MONTH_SQL, SEASONALITY_WEEKDAY_SQL)
    return (CUSTOMER_METRICS_SQL, VOLUME_CONCENTRATION_SQL, CORRIDOR_SUMMARY_SQL,
            SEASONALITY_DAY_OF_MONTH_SQL, SEASONALITY_WEEKDAY_SQL)


_METRICS, _CONC, _CORR, _DOM, _WD = _sql_imports()

# Reference SQL (DuckDB): null counts of the four required fact columns.
TRANSFERS_NOT_NULL_SQL = """
SELECT 'transfer_id' AS column_name, CAST(count(*) FILTER (WHERE transfer_id IS NULL) AS BIGINT) AS failing_rows FROM transfers
UNION ALL SELECT 'customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM transfers
UNION ALL SELECT 'send_amount_gbp', CAST(count(*) FILTER (WHERE send_amount_gbp IS NULL) AS BIGINT) FROM transfers
UNION ALL SELECT 'corridor', CAST(count(*) FILTER (WHERE corridor IS NULL) AS BIGINT) FROM transfers
"""

# Reference SQL: key checks on both dimensions.
DIMENSION_KEY_CHECKS_SQL = """
SELECT 'tariffs' AS table_name, 'corridor' AS column_name, 'not_null' AS test,
       CAST(count(*) FILTER (WHERE corridor IS NULL) AS BIGINT) AS failures FROM tariffs
UNION ALL SELECT 'tariffs', 'corridor', 'unique', CAST(count(*) AS BIGINT) FROM
  (SELECT corridor FROM tariffs WHERE corridor IS NOT NULL GROUP BY corridor HAVING count(*) > 1)
UNION ALL SELECT 'fx_rates', 'currency', 'not_null',
       CAST(count(*) FILTER (WHERE currency IS NULL) AS BIGINT) FROM fx_rates
UNION ALL SELECT 'fx_rates', 'currency', 'unique', CAST(count(*) AS BIGINT) FROM
  (SELECT currency FROM fx_rates WHERE currency IS NOT NULL GROUP BY currency HAVING count(*) > 1)
"""

# Reference SQL: the eight range rules on the marts.
MART_RANGE_CHECKS_SQL = f"""
WITH r AS ({_METRICS}), c AS ({_CONC}), k AS ({_CORR}), d AS ({_DOM}), w AS ({_WD})
SELECT 'customer_rfm' AS model, 'monetary_gbp' AS column_name,
       CAST(count(*) FILTER (WHERE monetary_gbp < 0) AS BIGINT) AS failing_rows FROM r
UNION ALL SELECT 'volume_concentration', 'top_1pct_volume_share',
  CAST(count(*) FILTER (WHERE top_1pct_volume_share < 0 OR top_1pct_volume_share > 100) AS BIGINT) FROM c
UNION ALL SELECT 'volume_concentration', 'top_5pct_volume_share',
  CAST(count(*) FILTER (WHERE top_5pct_volume_share < 0 OR top_5pct_volume_share > 100) AS BIGINT) FROM c
UNION ALL SELECT 'volume_concentration', 'top_10pct_volume_share',
  CAST(count(*) FILTER (WHERE top_10pct_volume_share < 0 OR top_10pct_volume_share > 100) AS BIGINT) FROM c
UNION ALL SELECT 'corridor_summary', 'n_transfers', CAST(count(*) FILTER (WHERE n_transfers < 1) AS BIGINT) FROM k
UNION ALL SELECT 'corridor_summary', 'total_volume_gbp',
  CAST(count(*) FILTER (WHERE total_volume_gbp < 0) AS BIGINT) FROM k
UNION ALL SELECT 'seasonality_day_of_month', 'day_of_month',
  CAST(count(*) FILTER (WHERE day_of_month < 1 OR day_of_month > 31) AS BIGINT) FROM d
UNION ALL SELECT 'seasonality_weekday', 'iso_dow',
  CAST(count(*) FILTER (WHERE iso_dow < 1 OR iso_dow > 7) AS BIGINT) FROM w
"""

# Reference SQL: both volumes, if they differ by more than a penny.
RECONCILE_VOLUME_SQL = f"""
SELECT staging_v, mart_v FROM
  (SELECT coalesce(CAST(sum(CAST(round(send_amount_gbp * 100) AS BIGINT)) AS DOUBLE) / 100, 0) AS staging_v FROM transfers),
  (SELECT coalesce(sum(monetary_gbp), 0) AS mart_v FROM ({customers.CUSTOMER_SCORES_SQL}))
WHERE abs(staging_v - mart_v) > 0.01
"""

# Reference SQL: scores and segments that aren't among the accepted values.
RFM_ACCEPTED_VALUES_SQL = f"""
WITH rfm AS (
  SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
                 WHEN m_score >= 4 OR f_score >= 4 THEN 'Loyal'
                 WHEN r_score <= 2 AND (f_score >= 3 OR m_score >= 3) THEN 'At Risk'
                 WHEN r_score <= 2 THEN 'Hibernating' ELSE 'Regular' END AS rfm_segment
  FROM ({customers.CUSTOMER_SCORES_SQL})),
named AS (
  SELECT 'r_score' AS column_name, CAST(r_score AS VARCHAR) AS value FROM rfm
  UNION ALL SELECT 'f_score', CAST(f_score AS VARCHAR) FROM rfm
  UNION ALL SELECT 'm_score', CAST(m_score AS VARCHAR) FROM rfm
  UNION ALL SELECT 'rfm_segment', rfm_segment FROM rfm)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n_rows FROM named
WHERE CASE WHEN column_name = 'rfm_segment' THEN value NOT IN ('Champions', 'Loyal', 'At Risk', 'Hibernating', 'Regular')
           ELSE value NOT IN ('1', '2', '3', '4', '5') END
GROUP BY column_name, value
"""
