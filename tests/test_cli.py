from datetime import datetime, timezone

import pytest

from rollbook.cli import build_parser, main
from rollbook.jobs import get_all_jobs
from rollbook.sources.outputs import Release


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_option_types_are_inferred_from_defaults():
    options = build_parser().parse_args(
        ["events_as_of", "in", "--at", "2025-08-01T12:00"]
    )
    assert options.at == datetime(2025, 8, 1, 12)


def test_time_options_default_to_current_time_unless_overridden():
    start_time = datetime.now(timezone.utc).replace(tzinfo=None)
    parser = build_parser()
    assert parser.parse_args(["restore_events", "in"]).now >= start_time
    assert parser.parse_args(["current_year_counts", "in"]).today >= start_time.date()
    assert (
        parser.parse_args(["parse_terms", "in", "--today", "2013-01-01"]).today.year
        == 2013
    )


def test_report_is_published_under_job_name(spark, small_dir, output_dir, capsys):
    main(["report_course_by_term", small_dir, output_dir, "--terms", '["25S2"]'])
    report = Release(spark, output_dir).read("report_course_by_term")
    assert report.columns == ["course_name", "term_25s2"] and not report.isEmpty()
    assert "term_25s2" in capsys.readouterr().out


def test_stream_publishes_its_own_tables(spark, small_dir, output_dir):
    main(["stream_daily_term_changes", small_dir, output_dir, "--batch-bytes", "1000"])
    assert Release(spark, output_dir).table_names == [
        "live_term_changes",
        "live_term_changes_ids",
    ]
