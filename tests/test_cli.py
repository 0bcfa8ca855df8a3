import pytest

from playshelf.cli import build_parser, main
from playshelf.jobs import JOBS
from tests.support import (
    make_game_details,
    write_input_tables,
    append_input_file,
    rows_of,
    make_stop_word_rows,
)


def test_runs_job_with_options(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "in", game_details=[make_game_details(1, "unused", "Free to Play")]
    )
    append_input_file(tmp_path, "stop_words", make_stop_word_rows("to", "play"))
    options = [
        "--text-column",
        "genre",
        "--stop-words",
        str(tmp_path / "stop_words.parquet"),
    ]

    main(["description_terms", data_dir, "--result", str(tmp_path / "terms"), *options])

    assert rows_of(spark.read.parquet(str(tmp_path / "terms"))) == [(1, "free", 1, 1)]


def test_help_lists_every_job():
    help_text = build_parser().format_help()

    assert all(name in help_text for name in JOBS)


def test_rejects_option_from_another_job():
    with pytest.raises(SystemExit):
        main(["library_summary", "anywhere", "--salt", "x"])
