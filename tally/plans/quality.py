"""Data-quality jobs over stored tables, and the nightly integrity audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import quality as Q
from tally.plans.common import open_ledger
from tally.plans.publish import publish
from tally.session import run_dir


def check_category_rule_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_category_rule(open_ledger(spark, root))


def unique_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.unique_conflicts(open_ledger(spark, root))


def orphan_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.orphan_rows(open_ledger(spark, root))


def audit_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.audit_constraints(open_ledger(spark, root))


def integrity_audit_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the findings, each table's failing rows (quarantine/) and passing
    rows (clean/), then the completion marker; return the findings."""
    ledger = open_ledger(spark, root)
    out = out or run_dir(spark, "integrity_audit")
    findings_path = f"{out}/findings.parquet"
    Q.integrity_findings(ledger).write.mode("overwrite").parquet(findings_path)
    findings = spark.read.parquet(findings_path)
    clean, quarantine = {}, {}
    for name, df in ledger.tables().items():
        clean[name], quarantine[name] = Q.split_by_findings(df, name, findings)
    publish(spark, {**{f"clean/{k}": v for k, v in clean.items()},
                    **{f"quarantine/{k}": v for k, v in quarantine.items()}}, out,
            note="integrity_audit")
    return findings
