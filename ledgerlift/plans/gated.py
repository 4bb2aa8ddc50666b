"""Batch load that writes to the target only if all data quality rules pass."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from ledgerlift.errors import InvalidArgument, QualityFailure
from ledgerlift.functions.dates import DEFAULT_BATCH_DATE
from ledgerlift.plans.batch_load import (
    DEFAULT_JOB_NAME,
    run_batch_load,
    run_journal,
    target_table,
)
from ledgerlift.plans.inputs import FolderSource
from ledgerlift.schemas import BOOLEAN, DOUBLE, LONG, STRING, build_schema
from ledgerlift.sources.scratch import ScratchCopy, resolve_work_dir
from ledgerlift.sources.sinks import APPEND, OVERWRITE, Sink
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable

RULE_RESULT_SCHEMA = build_schema(
    rule=STRING,
    broken_rows=LONG,
    total_rows=LONG,
    tolerated_share=DOUBLE,
    passed=BOOLEAN,
)


@dataclass(frozen=True)
class Rule:
    """A data quality rule for enriched rows.

    The fraction of rows matching the SQL predicate `broken_when` must not exceed `tolerated_share`.
    """

    name: str
    broken_when: str
    tolerated_share: float = 0.0


DEFAULT_RULES = (
    Rule("amount_not_finite", "isnan(amount) OR amount = DOUBLE('inf')", 0.001),
    Rule("amount_implausible", "amount >= 100000 AND amount < DOUBLE('inf')", 0.001),
    Rule("name_missing", "coalesce(customer_name, '') = ''", 0.05),
    Rule("dated_after_the_run", "transaction_date > processing_timestamp"),
)


def evaluate_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate all rules in a single scan and return one result row per rule.

    An empty batch fails every rule, so a source outage cannot truncate the target.
    """
    if not rules:
        raise InvalidArgument("a quality check needs at least one rule")
    rule_aggregates = [
        struct(
            lit(rule.name).alias("rule"),
            count_if(expr(rule.broken_when)).alias("broken_rows"),
            F.count("*").alias("total_rows"),
            lit(float(rule.tolerated_share)).alias("tolerated_share"),
        )
        for rule in rules
    ]
    counts_df = rows.agg(array(rule_aggregates).alias("findings")).select(
        inline("findings")
    )
    passed = expr("total_rows > 0 AND broken_rows <= tolerated_share * total_rows")
    return counts_df.withColumn("passed", passed)


@dataclass(frozen=True)
class QualityGate:
    """A sink that validates each batch before writing it to `target`.

    A failing batch raises `QualityFailure` and leaves the target unchanged. The batch is staged in
    shared storage first, so the published rows are exactly those validated. `findings` is
    overwritten with the rule results whether the batch passes or fails.
    """

    target: Sink
    findings: Sink
    rules: Sequence[Rule] = DEFAULT_RULES

    def write(
        self, rows: DataFrame, mode: str = APPEND, **metrics: Column
    ) -> dict[str, Any]:
        failed_rules_expr = collect_list(when(~col("passed"), col("rule")))
        with ScratchCopy(rows) as staged:
            results_df = evaluate_rules(staged.rows, self.rules)
            failed_rules = self.findings.write(
                results_df, OVERWRITE, failed=failed_rules_expr
            )["failed"]
            if failed_rules:
                raise QualityFailure(f"the batch fails {', '.join(failed_rules)}")
            return self.target.write(staged.rows, mode, **metrics)

    def read(self) -> DataFrame:
        return self.target.read()

    def count(self) -> int:
        return self.target.count()


def rule_results_table(spark: SparkSession, work_dir: str) -> ParquetTable:
    """Return the table of rule results for the last batch validated in `work_dir`."""
    return ParquetTable(spark, join(work_dir, "quality_findings"), RULE_RESULT_SCHEMA)


def quality_gated_load(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    batch_date: str = DEFAULT_BATCH_DATE,
) -> DataFrame:
    """Overwrite the target only if the batch passes the default rules; return the rule results."""
    work_dir = resolve_work_dir(spark, work_dir)
    source = FolderSource.at(spark, source_dir)
    journal = run_journal(spark, work_dir)
    quality_gate = QualityGate(
        target_table(spark, work_dir), rule_results_table(spark, work_dir)
    )
    with suppress(QualityFailure):
        run_batch_load(
            DEFAULT_JOB_NAME, batch_date, source, quality_gate, journal, OVERWRITE
        )
    return quality_gate.findings.read()
