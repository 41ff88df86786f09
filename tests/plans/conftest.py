from itertools import product

import pytest

from tests.support import write_registry


@pytest.fixture
def full_schedules() -> list[tuple]:
    """Enroll every student in every course, so the other tables are negligible in size."""
    return list(product(range(200), range(200), ("24S1", "24S2")))


@pytest.fixture
def school_dir(tmp_path) -> str:
    """Write five synthetic students with ties, gaps and duplicate names, verifiable by hand."""
    schedules = {
        (1, "24S1"): [1, 2],
        (1, "25S1"): [3],
        (2, "24S1"): [1],
        (2, "24S2"): [2, 3],
        (3, "24S1"): [1, 2, 3],
        (4, "13S2"): [4],
        (4, "24S1"): [1, 2],
    }
    return write_registry(
        tmp_path / "school",
        programs=[(1, "Letras, plan antiguo"), (2, "Ciencias")],
        courses=[
            (1, "Data I", 5),
            (2, "big data", 9),
            (3, "Cálculo", 10),
            (4, "Ética", 1),
            (5, "Arte", 3),
        ],
        students=[
            (1, "Ana", "Ruiz", "ana@x.example", 20, True, 1),
            (2, "Luis", "Peña", "luis@x.example", 16, True, 1),
            (3, "Eva", "Sol", "eva@x.example", 255, False, 2),
            (4, "Ana", "Ruiz", None, 25, True),
            (5, "Noa", "Gil", "noa@x.example", 30, False),
        ],
        enrollments=[
            (student_id, course_id, term)
            for (student_id, term), course_ids in schedules.items()
            for course_id in course_ids
        ],
    )
