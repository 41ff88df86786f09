"""Generate a small random registry of edge cases and invalid data.

All values are synthetic, including the logins and the corrupted text. They are sampled from small
value sets, so nulls, ties, duplicates, collisions, orphans and cycles are common.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import write_registry

NAMES = [
    "Ana",
    "ANA ",
    " Ana",
    "Paz,",
    ",",
    "Quelmán",
    "QUELMÁN  ",
    "Quelma\u0301n",
    "Gil  de Sol",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "  ",
    "Sol\u00a0Paz",
    "Мир\tИва",
    "𠮷" * 60,
    "x" * 61,
    "a\nb c\nd",
]
EMAILS = [
    None,
    "",
    " ",
    "SIN-correo@campus.example",
    "é@x.example",
    "É@x.example ",
    "e" * 121,
]
PHONES = [None, "", "000000", "555", "555 ", "1" * 21, "u1@x.example"]
TERMS = [
    "23S2",
    "24S1",
    "24s1",
    "24S1  ",
    "24S2",
    "25S1",
    "25S1",
    "25S2",
    "10S1",
    "29S2",
]
BAD_TERMS = [
    None,
    "",
    " 24S1",
    "24S1\n",
    "24S1\t",
    "09S1",
    "30S1",
    "24S3",
    "２４S1",
    "85S20",
]
PROGRAM_NAMES = [
    None,
    "",
    "Arte",
    "ARTE ",
    "Física (Plan Antiguo)",
    "Fisica",
    "Óptica",
    "p" * 81,
]
LANGUAGES = [None, "", " ", "inglés", "INGLÉS ", "ingles", "ruso", "l" * 41]
LEVELS = [None, "A1", "a1 ", "B2", "", "n" * 21]
AGES = [
    None,
    "",
    " 21 ",
    "+19",
    "-0",
    "-4",
    "15",
    "255",
    "256",
    "2e1",
    "1.0",
    "20\n",
    "9" * 45,
]
SIGNED_AT_VALUES = [
    *[
        None,
        "",
        "ayer",
        "2025-02-30",
        "2024-02-29",
        " 2025-08-03 ",
        "2025-8-3",
        "0000-01-01",
    ],
    *["0001-01-01", "1582-10-10", "9999-12-31 23:59:59", "2025-03-09 00:30:00"],
    *[
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "2025-01-01T10:00:00",
        "2025-01-01\n",
    ],
]
DOCUMENTS = [
    '{"tipo":"pago","origen":"portal","entidad":"estudiante","id":%d}',
    '{"tipo":"Pago","entidad":"estudiante","id":"%d"}',
    ' {"tipo":null,"tipo":"late","origen":true,"entidad":"estudiante","id":%d}\n',
    '{"x":{"tipo":"deep"},"tipo":["a"],"origen":"{q}\\u00e9","entidad":"estudiante","id":"0%d"}',
    '[{"tipo":"in a list"},%d]',
]
BAD_DOCUMENTS = [
    None,
    "",
    "7",
    '"s"',
    "{'a':1}",
    '{"a":1} x',
    '{"a":1}]',
    "[1,]",
    '{"a":NaN}',
    "{",
]
BASE_TIMESTAMPS = ["2025-03-09 00:30", "2025-07-01", "2025-10-01", "2026-01-01"]
TIME_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (0, 0, 0.000001, 300, 2 * 86400)
]
PRINCIPALS = [None, "ana", "Ana ", "luis", "readers", "tutors", "deans"]
ACTIONS = [
    "grant",
    "grant",
    "grant",
    "deny",
    "revoke",
    "revoke",
    "add_member",
    "drop_member",
]
OBJECT_TYPES = [
    "table",
    "table",
    "view",
    "view",
    "view",
    "schema",
    "synonym",
    "database",
]


def write_edge_case_registry(registry_dir: Path, seed: int) -> str:
    return write_registry(registry_dir, **generate_edge_case_rows(seed))


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def weighted_choice(common: list, rare: list):
        return choice(common if rng.random() < 0.85 else rare)

    def make_foreign_key(upper_bound: int) -> int | None:
        return weighted_choice(list(range(-1, upper_bound)), [None, 2**40])

    def make_timestamp() -> datetime:
        return datetime.fromisoformat(choice(BASE_TIMESTAMPS)) + choice(
            TIME_OFFSETS
        ) * rng.randint(-2, 2)

    def make_email() -> str | None:
        return choice([*EMAILS, *[f"u{i}@x.example" for i in range(40)]])

    def make_enrollment_key() -> tuple:
        return (
            make_foreign_key(12),
            make_foreign_key(8),
            weighted_choice(TERMS, BAD_TERMS),
        )

    def make_feed(count: int, make_record) -> list[tuple]:
        rows = [
            (i * 3 - 5, *make_record(), make_timestamp(), make_timestamp())
            for i in range(count)
        ]
        rows += rng.choices(rows, k=count // 5)
        rng.shuffle(rows)
        return rows

    def make_student() -> tuple:
        person = (
            weighted_choice(NAMES, EDGE_CASE_NAMES),
            weighted_choice(NAMES, EDGE_CASE_NAMES),
            make_email(),
        )
        age = weighted_choice([16, 30, 254], [None, -1, 15, 255, 256, 32767])
        handles = choice([None, None, "", "@t"]), choice([None, None, "@i"])
        active = weighted_choice([True, True, False], [None])
        return *person, age, active, make_foreign_key(7), make_foreign_key(20), *handles

    def make_application() -> tuple:
        language_indices = range(choice([0, 2, 6]))
        languages = [
            weighted_choice([(choice(LANGUAGES), choice(LEVELS))], [None])
            for _ in language_indices
        ]
        phone = choice([*PHONES, *map(str, range(40))])
        person = (
            weighted_choice(NAMES, EDGE_CASE_NAMES),
            weighted_choice(NAMES, EDGE_CASE_NAMES),
            make_email(),
            phone,
        )
        program = make_foreign_key(20), choice(
            [*PROGRAM_NAMES, "Nuevo", "nuevo ", "Otro"]
        )
        age = choice([*AGES, *["018"] * 20])
        return (
            *person,
            age,
            choice(SIGNED_AT_VALUES),
            *program,
            weighted_choice([languages], [None]),
        )

    def make_event_write() -> tuple:
        operation = weighted_choice(
            ["insert", "update", "update", "delete"], ["touch", "INSERT"]
        )
        payload = weighted_choice(
            [choice(DOCUMENTS) % rng.randint(-1, 9)], BAD_DOCUMENTS
        )
        return choice([0, rng.randint(1, 40), rng.randint(1, 40)]), operation, payload

    def make_log_record() -> tuple:
        action = choice(
            [*ACTIONS, *["read"] * 6, *["login_failed"] * 8, "logout", "GRANT"]
        )
        principals = [choice(PRINCIPALS) for _ in range(3)]
        return (
            action,
            *principals,
            make_foreign_key(choice([6, 45])),
            choice([None, "h1", "H1", "h2"]),
        )

    def make_catalog_object() -> tuple:
        name = choice(["enrollments", "Enrollments ", "REGISTRY", "other"])
        return make_foreign_key(choice([4, 4, 45])), name, choice(OBJECT_TYPES)

    def make_enrollment_change() -> tuple:
        return (
            rng.randint(1, 90),
            weighted_choice(["insert", "insert", "delete"], ["hold"]),
            *make_enrollment_key(),
        )

    course_names = [None, "Big DATA", "data ", "Dáta", "Data", "c" * 101, *"ABCDEFGHIJ"]
    edge_case_credits = [None, -32768, 0, 10, 11, 32767]
    containers = [
        (0, None, "d", "database"),
        (1, 0, "Registry ", "schema"),
        (2, 0, "s", "schema"),
    ]
    return {
        "programs": [(i, choice(PROGRAM_NAMES)) for i in range(-1, 8)],
        "courses": [
            (
                i,
                choice(course_names),
                weighted_choice([1, 3, 6, 7, 9], edge_case_credits),
            )
            for i in range(14)
        ],
        "contacts": [(i, make_email(), choice(PHONES)) for i in range(20)],
        "students": [(i, *make_student()) for i in range(-1, 30) if i != 7],
        "student_languages": [
            (make_foreign_key(12), choice(LANGUAGES), choice(LEVELS)) for _ in range(90)
        ],
        "enrollments": [make_enrollment_key() for _ in range(260)],
        "enrollment_changes": make_feed(260, make_enrollment_change),
        "applications": make_feed(50, make_application),
        "app_event_writes": make_feed(240, make_event_write),
        "security_log": make_feed(500, make_log_record),
        "catalog_objects": containers
        + [(i, *make_catalog_object()) for i in range(4, 42)],
        "object_dependencies": [
            (rng.randint(0, 44), make_foreign_key(45)) for _ in range(70)
        ],
    }
