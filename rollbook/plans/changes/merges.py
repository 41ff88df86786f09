"""Merge feeds into tables. Merges are idempotent: reapplying the same feed changes nothing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import normalize_non_empty
from rollbook.operators.joins import lookup
from rollbook.operators.loading import quarantine_table_name
from rollbook.operators.merging import merge_changes
from rollbook.registry.cascades import DELETED_ENROLLMENTS
from rollbook.registry.derived import RegistryOutputs
from rollbook.registry.enrollments import (
    CHANGE_ORDER,
    KEY,
    get_valid_changes,
    get_rejected_changes,
    well_formed,
)
from rollbook.registry.identity import last_identity, with_identity
from rollbook.registry.tables import (
    APPLICATIONS,
    CONTACTS,
    ENROLLMENT_CHANGES,
    ENROLLMENTS,
)
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs
from rollbook.sources.scratch import materialize
from rollbook.sources.sizing import sized_by


@sized_by(ENROLLMENTS, ENROLLMENT_CHANGES)
def merge_enrollment_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed's latest insert or delete for each key to the valid enrollments.

    Publishes the merged ``enrollments``, ``enrollments_deleted``, and the rejected changes as
    ``enrollment_changes_quarantine``. Returns each key with its merge outcome.
    """
    inputs = Inputs(spark, input_dir)
    outputs = RegistryOutputs(spark, output_dir)
    feed = inputs.read(ENROLLMENT_CHANGES)
    is_deleted = F.col("outcome") == "deleted"
    merged = outputs.write_split(
        merge_changes(
            well_formed(inputs.read(ENROLLMENTS)), get_valid_changes(feed), CHANGE_ORDER
        ),
        F.when(is_deleted, DELETED_ENROLLMENTS).otherwise(ENROLLMENTS.name),
        {ENROLLMENTS.name: KEY, DELETED_ENROLLMENTS: KEY},
    )
    net_changes = merged.filter(F.col("outcome") != "kept")
    outputs.follow_enrollments(
        inputs, net_changes.withColumn("delta", F.when(is_deleted, -1).otherwise(1))
    )
    outputs.write(
        quarantine_table_name(ENROLLMENT_CHANGES.name), get_rejected_changes(feed)
    )
    outputs.publish()
    return merged


def upsert_contacts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert contacts from applications by email, updating phones and inserting new contacts.

    Each email uses the phone from its latest application with a non-empty phone. New contacts get
    the next identity keys, ordered by their first application. Publishes ``contacts`` and the note
    ``last_contact_id``.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    latest_phones = materialize(_latest_phones_by_email(inputs.read(APPLICATIONS)))
    contacts = inputs.read(CONTACTS).withColumn(
        "email_key", normalize_non_empty("email")
    )

    phone = F.coalesce("offered_phone", "phone")
    outcome = F.when(phone.eqNullSafe(F.col("phone")), "unchanged").otherwise("updated")
    updated = lookup(contacts, latest_phones, "email_key").select(
        "contact_id", "email", phone.alias("phone"), outcome.alias("outcome")
    )

    new_contacts = latest_phones.join(
        contacts.select("email_key").distinct(), "email_key", "left_anti"
    )
    last_id = last_identity(inputs, CONTACTS)
    inserted = with_identity(
        new_contacts, CONTACTS, ["first_form"], last_id, outputs
    ).select(
        "contact_id",
        F.col("email_key").alias("email"),
        F.col("offered_phone").alias("phone"),
        F.lit("inserted").alias("outcome"),
    )
    merged = outputs.write_annotated(
        CONTACTS.name, updated.unionByName(inserted), CONTACTS.columns
    )
    outputs.publish()
    return merged


def _latest_phones_by_email(applications: DataFrame) -> DataFrame:
    with_email = applications.withColumn(
        "email_key", normalize_non_empty("email")
    ).filter(F.isnotnull("email_key"))
    recency = F.when(F.col("phone") != "", F.struct("submitted_at", "application_id"))
    return with_email.groupBy("email_key").agg(
        F.min("application_id").alias("first_form"),
        F.max_by("phone", recency).alias("offered_phone"),
    )
