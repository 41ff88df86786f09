"""Insert courses, assigning each an identity key and a user-facing code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import normalize_text
from rollbook.operators.constraints import (
    any_of,
    first_violated_rule,
    row_rules,
    flag_duplicates,
)
from rollbook.operators.joins import mark_present, union_all
from rollbook.operators.loading import insert_rows, quarantine_table_name
from rollbook.registry.identity import identity_note_key, with_identity
from rollbook.registry.tables import COURSES, MIGRATED_COURSES
from rollbook.sources.outputs import Outputs
from rollbook.sources.scratch import materialize

ACCEPTED_REQUESTS = "course_requests"
REJECTED_REQUESTS = quarantine_table_name(ACCEPTED_REQUESTS)
_REQUEST_COLUMNS = ["request_id", "course_name", "credits"]


def insert_requested_courses(outputs: Outputs, requests: DataFrame) -> DataFrame:
    """Append valid ``requests`` to the output folder's ``migrated_courses`` and publish it.

    A request has a ``request_id``, a ``course_name`` and ``credits``. Its ``status`` is bad_name,
    bad_credits, name_taken or inserted; among valid requests for the same name, the lowest id wins.
    Keys and codes continue the sequences started by ``migrate_courses``, in request order. Statuses
    are stored in ``course_requests`` and its quarantine table, and requests already recorded there
    are not reprocessed. Returns the status, ``course_id`` and ``course_code`` of every request.
    """
    courses = outputs.read(MIGRATED_COURSES.name)
    pending = requests.select(*_REQUEST_COLUMNS).distinct()
    if ACCEPTED_REQUESTS in outputs:
        pending = pending.join(
            _read_request_statuses(outputs), "request_id", "left_anti"
        )
    validated = materialize(_validate_requests(pending, courses))
    is_valid = F.col("status") == "inserted"

    sequence_key = identity_note_key(MIGRATED_COURSES)
    last_id = outputs.notes[sequence_key]
    code_offset = outputs.notes["next_course_code"] - (last_id + 1)
    with_ids = with_identity(
        validated.filter(is_valid), MIGRATED_COURSES, ["request_id"], last_id, outputs
    )
    accepted = with_ids.withColumn("course_code", F.col("course_id") + code_offset)
    new_rows = accepted.withColumnRenamed("credits", "credits_ects")
    insert_result = insert_rows(courses, new_rows, MIGRATED_COURSES, parents={})
    outputs.append(MIGRATED_COURSES.name, insert_result.added)
    outputs.append(ACCEPTED_REQUESTS, accepted)
    outputs.append(REJECTED_REQUESTS, validated.filter(~is_valid))
    outputs.publish(next_course_code=outputs.notes[sequence_key] + 1 + code_offset)
    return _read_request_statuses(outputs).join(requests, "request_id", "left_semi")


def _read_request_statuses(outputs: Outputs) -> DataFrame:
    return union_all(map(outputs.read, (ACCEPTED_REQUESTS, REJECTED_REQUESTS)))


def _validate_requests(requests: DataFrame, courses: DataFrame) -> DataFrame:
    rules = {
        "bad_name": any_of(row_rules(COURSES, ["course_name"]).values()),
        "bad_credits": any_of(row_rules(COURSES, ["credits"]).values()),
    }
    checked = requests.withColumns(
        {"fault": first_violated_rule(rules), "name_key": normalize_text("course_name")}
    )
    with_duplicate_flag = flag_duplicates(
        checked, [F.col("name_key")], F.isnull("fault"), F.col("request_id"), "claimed"
    )
    existing_names = courses.select(
        normalize_text("course_name").alias("name_key")
    ).distinct()
    uniqueness_rules = {"name_taken": F.col("claimed") | F.col("in_use")}
    status = F.coalesce(
        "fault", first_violated_rule(uniqueness_rules, otherwise="inserted")
    )
    return mark_present(with_duplicate_flag, existing_names, "in_use").select(
        *_REQUEST_COLUMNS, status.alias("status")
    )
