"""The audit trail of permission changes and failed logins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import normalize_text
from rollbook.operators.runs import with_run_start
from rollbook.registry.security import FAILED_LOGIN, audited_records
from rollbook.registry.tables import SECURITY_LOG
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs


def audit_trail(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated audit records as ``audit_trail``, partitioned by ``log_day``."""
    outputs = Outputs(spark, output_dir)
    records = audited_records(Inputs(spark, input_dir).read(SECURITY_LOG)).distinct()
    outputs.write("audit_trail", records, partition_by="log_day")
    outputs.publish()
    return outputs.read("audit_trail")


def failed_login_bursts(
    spark: SparkSession,
    input_dir: str,
    *,
    gap_seconds: int = 300,
    min_failures: int = 5
) -> DataFrame:
    """Find bursts of failed logins per login name, and count the distinct hosts in each burst."""
    log = Inputs(spark, input_dir).read(SECURITY_LOG)
    failures = (
        log.filter((F.col("action_name") == FAILED_LOGIN) & F.isnotnull("actor_name"))
        .select(
            "log_id",
            normalize_text("actor_name").alias("login_name"),
            "logged_at",
            "client_host",
        )
        .distinct()
    )
    return (
        with_run_start(failures, "login_name", "logged_at", gap_seconds)
        .groupBy("login_name", F.col("run_start").alias("first_at"))
        .agg(
            F.max("logged_at").alias("last_at"),
            F.count("*").alias("failures"),
            F.count_distinct("client_host").alias("host_count"),
        )
        .filter(F.col("failures") >= min_failures)
    )
