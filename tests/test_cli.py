import pytest

from lapwise.cli import main
from lapwise.jobs import JOBS
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import result, split


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_save_option_writes_result_as_parquet(spark, small_dir, out_dir):
    main(["races_per_athlete", small_dir, "--save", out_dir])
    assert_same_rows(
        spark.read.parquet(out_dir), run_sql("races_per_athlete", small_dir)
    )


def test_cohort_option_selects_model_cohort(spark, tables, out_dir):
    race = {"season": "2001-2002", "event": "500m", "gender": "m"}
    data_dir = tables(
        race_results=[result(1, place="1", **race)],
        race_splits=[split(n, n, **race) for n in (1, 2)],
    )
    main(
        ["model_features", data_dir, "--cohort", "2001-2002,500m,m", "--save", out_dir]
    )
    assert spark.read.parquet(out_dir).count() == 1


def test_jobs_that_write_tables_require_out_dir(spark, small_dir, out_dir, capsys):
    with pytest.raises(SystemExit):
        main(["stream_new_rounds", small_dir])
    main(
        ["stream_new_rounds", small_dir, "--out-dir", out_dir, "--files-per-batch", "1"]
    )
    assert "last_race" in capsys.readouterr().out
