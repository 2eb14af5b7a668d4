"""Validate archives before loading and report the reason for each rejection.

An entire archive is rejected if it or one of its bundles cannot be opened, a role file is corrupt, or
a role is missing from all of its bundles. A role missing from a single bundle is only a warning.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import FEED_DATE
from shelfwise.functions.names import ROLES
from shelfwise.plans.reporting import report_findings
from shelfwise.plans.scratch import stage_lookup_table, stage
from shelfwise.sources.archives import ARCHIVE_COLUMNS

FINDINGS = "findings"
MISSING_ROLE = "missing_role"

_FINDING_SCHEMA = "struct<bundle_pos: int, bundle: string, role: string, member: string, fault: string, rejects: boolean>"


@dataclass(frozen=True)
class ScreeningResult:
    """The validation result returned by ``screen``.

    Attributes:
        blocks: The text blocks of the accepted archives.
        verdicts: One row per archive, with an ``accepted`` flag.
        findings: Every ``fault`` or missing role, its location, and whether it ``rejects`` its archive.
        usable_days: Maps each feed date, in ascending order, to whether any of its archives is accepted.
    """

    blocks: DataFrame
    verdicts: DataFrame
    findings: DataFrame
    usable_days: dict[date, bool]


def screen(blocks: DataFrame) -> ScreeningResult:
    """Validate the extracted archives without rereading their text, and log every finding."""
    validated = stage(
        _validate_archives(blocks),
        n_findings=F.sum(F.size(FINDINGS)),
        days=F.collect_set(FEED_DATE),
        usable_days=F.collect_set(F.when(F.col("accepted"), F.col(FEED_DATE))),
    )
    findings = validated.rows.select(*ARCHIVE_COLUMNS, F.inline(FINDINGS))
    if validated.figures["n_findings"]:
        report_findings("Archive finding", findings)
    rejected_ids = validated.rows.filter("NOT accepted").select("archive_id")
    # The rejected IDs may be small enough to broadcast even when the full validation result is not.
    rejected_ids = (
        F.broadcast(rejected_ids)
        if validated.is_small
        else stage_lookup_table(rejected_ids)
    )
    return ScreeningResult(
        blocks=blocks.join(rejected_ids, "archive_id", "left_anti"),
        verdicts=validated.rows.select(*ARCHIVE_COLUMNS, "accepted"),
        findings=findings,
        usable_days={
            day: day in validated.figures["usable_days"]
            for day in sorted(validated.figures["days"])
        },
    )


def _validate_archives(blocks: DataFrame) -> DataFrame:
    """Return one row per archive. The size of its ``findings`` array is bounded by the archive's file listing."""
    is_corrupt = F.isnotnull("fault")
    file_finding = F.struct(
        "bundle_pos",
        "bundle",
        "role",
        "member",
        F.coalesce("fault", F.lit(MISSING_ROLE)),
        is_corrupt,
    )
    archives = blocks.groupBy(*ARCHIVE_COLUMNS).agg(
        F.collect_set(
            F.when(is_corrupt | F.isnull("member"), file_finding.cast(_FINDING_SCHEMA))
        ).alias("of_files"),
        F.array_compact(F.array(*map(_missing_role_finding, ROLES))).alias(
            "of_archive"
        ),
    )
    return archives.select(
        *ARCHIVE_COLUMNS, F.concat("of_files", "of_archive").alias(FINDINGS)
    ).withColumn("accepted", ~F.array_contains(f"{FINDINGS}.rejects", True))


def _missing_role_finding(role: str) -> Column:
    """Build an aggregate that returns a finding if bundles were opened but none has this role, or null otherwise."""
    finding_sql = f"cast((NULL, NULL, '{role}', NULL, '{MISSING_ROLE}', true) AS {_FINDING_SCHEMA})"
    return F.expr(
        f"if(bool_and(member IS NULL) FILTER (WHERE role = '{role}'), {finding_sql}, NULL)"
    )
