"""Table specifications for the registry: six exports, four feeds and a catalog."""

from dataclasses import replace

from pyspark.sql import functions as F

from rollbook.functions.json_text import is_json
from rollbook.functions.terms import is_term, stored_term
from rollbook.functions.text import full_name
from rollbook.spec import Check, Field, ForeignKey, OnDelete, TableSpec

UNSIGNED_BYTE_RANGE = (0, 255)
MINIMUM_AGE = 16
CREDIT_RANGE = (1, 10)
FIRST_CODE = 1000

# Substring of a program's name that marks it as retired.
RETIRED_PROGRAM_MARK = "plan antiguo"
# Placeholder entered when a person has no email address.
PLACEHOLDER_EMAIL = "sin-correo@campus.example"

CREDITS_CHECK = Check(
    "credits", "credits", lambda column: F.col(column).between(*CREDIT_RANGE)
)

PROGRAMS = TableSpec(
    "programs",
    fields=(
        Field("program_id", "bigint", required=True),
        Field("program_name", "string", required=True, max_length=80),
    ),
    key=("program_id",),
    unique=("program_name",),
)

COURSES = TableSpec(
    "courses",
    fields=(
        Field("course_id", "bigint", required=True),
        Field("course_name", "string", required=True, max_length=100),
        Field("credits", "smallint", required=True, value_range=UNSIGNED_BYTE_RANGE),
    ),
    key=("course_id",),
    unique=("course_name",),
    checks=(CREDITS_CHECK,),
)

CONTACTS = TableSpec(
    "contacts",
    fields=(
        Field("contact_id", "bigint", required=True),
        Field("email", "string", max_length=120),
        Field("phone", "string", max_length=20),
    ),
    key=("contact_id",),
    unique=("email",),
)

STUDENTS = TableSpec(
    "students",
    fields=(
        Field("student_id", "bigint", required=True),
        Field("first_name", "string", required=True, max_length=60),
        Field("last_name", "string", required=True, max_length=60),
        Field("email", "string", max_length=120),
        Field("age", "smallint", required=True, value_range=UNSIGNED_BYTE_RANGE),
        Field("active", "boolean", required=True, default=True),
        Field("program_id", "bigint"),
        Field("contact_id", "bigint"),
        Field("twitter", "string"),
        Field("instagram", "string"),
        Field("full_name", "string", computed=full_name),
    ),
    key=("student_id",),
    unique=("email",),
    checks=(Check("age", "age", lambda column: F.col(column) >= MINIMUM_AGE),),
    foreign_keys=(
        ForeignKey("program", "program_id", "programs", OnDelete.SET_NULL),
        ForeignKey("contact", "contact_id", "contacts", OnDelete.RESTRICT),
    ),
)

STUDENT_LANGUAGES = TableSpec(
    "student_languages",
    fields=(
        Field("student_id", "bigint", required=True),
        Field("language_name", "string", required=True, max_length=40),
        Field("language_level", "string", required=True, max_length=20),
    ),
    key=("student_id", "language_name"),
    foreign_keys=(ForeignKey("student", "student_id", "students", OnDelete.CASCADE),),
)

ENROLLMENTS = TableSpec(
    "enrollments",
    fields=(
        Field("student_id", "bigint", required=True),
        Field("course_id", "bigint", required=True),
        Field("term", "string", required=True, stored_as=stored_term),
    ),
    key=("student_id", "course_id", "term"),
    checks=(Check("term", "term", is_term),),
    foreign_keys=(
        ForeignKey("student", "student_id", "students", OnDelete.CASCADE),
        ForeignKey("course", "course_id", "courses", OnDelete.CASCADE),
    ),
)

# In foreign key dependency order: parent tables precede their child tables.
REGISTRY = (PROGRAMS, COURSES, CONTACTS, STUDENTS, STUDENT_LANGUAGES, ENROLLMENTS)

# Side table for the sparse social media columns, in folders where they are split from students.
STUDENT_SOCIALS = TableSpec(
    "student_socials",
    fields=(STUDENTS["student_id"], STUDENTS["twitter"], STUDENTS["instagram"]),
    key=("student_id",),
    foreign_keys=(ForeignKey("student", "student_id", "students", OnDelete.CASCADE),),
)

# Feeds are delivered at least once and in any order. Rows with the same key are exact duplicates.

ENROLLMENT_CHANGES = TableSpec(
    "enrollment_changes",
    fields=(
        Field("change_id", "bigint", required=True),
        Field("batch_id", "bigint", required=True),
        Field("change_kind", "string", required=True),
        Field("student_id", "bigint"),
        Field("course_id", "bigint"),
        Field("term", "string"),
        Field("changed_at", "timestamp_ntz", required=True),
        Field("received_at", "timestamp_ntz", required=True),
    ),
    key=("change_id",),
)

APPLICATIONS = TableSpec(
    "applications",
    fields=(
        Field("application_id", "bigint", required=True),
        Field("first_name", "string"),
        Field("last_name", "string"),
        Field("email", "string"),
        Field("phone", "string"),
        Field("age_text", "string"),
        Field("signed_text", "string"),
        Field("program_id", "bigint"),
        Field("program_name", "string"),
        Field(
            "languages", "array<struct<language_name string, language_level string>>"
        ),
        Field("submitted_at", "timestamp_ntz", required=True),
        Field("received_at", "timestamp_ntz", required=True),
    ),
    key=("application_id",),
    foreign_keys=(ForeignKey("program", "program_id", "programs"),),
)

APP_EVENT_WRITES = TableSpec(
    "app_event_writes",
    fields=(
        Field("write_id", "bigint", required=True),
        Field("event_id", "bigint", required=True),
        Field("change_kind", "string", required=True),
        Field("payload", "string"),
        Field("changed_at", "timestamp_ntz", required=True),
        Field("received_at", "timestamp_ntz", required=True),
    ),
    key=("write_id",),
    checks=(Check("json", "payload", is_json),),
)

SECURITY_LOG = TableSpec(
    "security_log",
    fields=(
        Field("log_id", "bigint", required=True),
        Field("action_name", "string", required=True),
        Field("actor_name", "string"),
        Field("grantee_name", "string"),
        Field("role_name", "string"),
        Field("object_id", "bigint"),
        Field("client_host", "string"),
        Field("logged_at", "timestamp_ntz", required=True),
        Field("received_at", "timestamp_ntz", required=True),
    ),
    key=("log_id",),
)

CATALOG_OBJECTS = TableSpec(
    "catalog_objects",
    fields=(
        Field("object_id", "bigint", required=True),
        Field("parent_id", "bigint"),
        Field("object_name", "string", required=True),
        Field("object_type", "string", required=True),
    ),
    key=("object_id",),
)

OBJECT_DEPENDENCIES = TableSpec(
    "object_dependencies",
    fields=(
        Field("referencing_id", "bigint", required=True),
        Field("referenced_id", "bigint"),
    ),
)

FEEDS = (ENROLLMENT_CHANGES, APPLICATIONS, APP_EVENT_WRITES, SECURITY_LOG)
INPUT_TABLES = (*REGISTRY, *FEEDS, CATALOG_OBJECTS, OBJECT_DEPENDENCIES)

# Courses after the schema migration that renames credits and adds a user-facing course code.
MIGRATED_COURSES = replace(
    COURSES.with_column_renamed("credits", "credits_ects"), name="migrated_courses"
).with_field(Field("course_code", "bigint", required=True))

# The current version of each event, built from the app_event_writes feed.
APP_EVENTS = TableSpec(
    "app_events",
    fields=(
        Field("event_id", "bigint", required=True),
        Field("payload", "string", required=True),
        Field("write_id", "bigint", required=True, hidden=True),
        Field("valid_from", "timestamp_ntz", required=True, hidden=True),
        Field("valid_to", "timestamp_ntz", required=True, hidden=True),
    ),
    key=("event_id",),
    checks=APP_EVENT_WRITES.checks,
)
