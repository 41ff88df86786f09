from rollbook.operators.policies import FLAG_IS_SET
from rollbook.registry.tables import PROGRAMS, STUDENTS
from rollbook.sources.backlog import Backlog
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs
from tests.support import final_plan, collect_rows, write_file, write_registry


def test_published_table_takes_precedence_over_export(spark, tmp_path):
    folder = write_registry(tmp_path, programs=[(1, "Arte"), (2, "Historia")])
    before = Inputs(spark, folder)
    outputs = Outputs(spark, folder)
    outputs.write("programs", before.read(PROGRAMS).filter("program_id = 2"))
    outputs.publish()
    after = Inputs(spark, folder)
    assert before.read(PROGRAMS).count() == 2
    assert collect_rows(after.read(PROGRAMS)) == [(2, "Historia")]
    assert before.fingerprint(PROGRAMS) != after.fingerprint(PROGRAMS)
    assert before.fingerprint(STUDENTS) == after.fingerprint(STUDENTS)


def test_row_policy_is_pushed_down_and_callable_from_sql(spark, tmp_path):
    students = [
        {"student_id": n, "active": flag} for n, flag in enumerate([True, False, None])
    ]
    folder = write_registry(tmp_path, students=students)
    visible = Inputs(spark, folder, {"students": FLAG_IS_SET.on("active")}).read(
        STUDENTS
    )
    assert [row.student_id for row in visible.collect()] == [0]
    assert "EqualTo(active,true)" in final_plan(visible)
    assert spark.sql("SELECT flag_is_set(true), flag_is_set(false)").first() == (
        True,
        False,
    )


def test_fingerprint_changes_on_same_size_file_overwrite(spark, tmp_path):
    path = tmp_path / "programs.parquet" / "part.parquet"
    inputs = Inputs(spark, str(tmp_path))
    write_file(path, PROGRAMS, [(1, "Arte")])
    size = path.stat().st_size
    before = inputs.fingerprint(PROGRAMS)
    assert inputs.fingerprint(PROGRAMS) == before
    write_file(path, PROGRAMS, [(2, "Cine")])
    assert path.stat().st_size == size and inputs.fingerprint(PROGRAMS) != before


def test_backlog_contains_only_new_and_modified_files(spark, tmp_path, output_dir):
    inputs = Inputs(spark, str(tmp_path))
    outputs = Outputs(spark, output_dir)

    def write_and_consume(*files: tuple[str, int]) -> list[int]:
        for name, program_id in files:
            write_file(tmp_path / "programs.parquet" / name, PROGRAMS, [(program_id,)])
        backlog = Backlog(inputs, PROGRAMS, outputs, "files")
        backlog.mark_taken(outputs)
        return sorted(row.program_id for row in backlog.read().collect())

    assert write_and_consume(("a", 1), ("b c", 2)) == [1, 2]
    assert write_and_consume() == []
    assert write_and_consume(("a", 3), ("d", 4)) == [3, 4]
