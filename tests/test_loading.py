"""Test loading raw files into tables. The malformed lines are synthetic test data."""

import pytest

from tallyrec import filesystem
from tallyrec.jobs import loading
from tallyrec.sources.csv_files import read_pairs_csv, read_ratings_csv
from tallyrec.sources.lines import read_lines
from tallyrec.sources.store import Store
from tallyrec.sources.tables import LINES_SCHEMA
from tests.comparison import assert_rows_equal
from tests.samples import make_df

RATING_FILES = {
    "a": [
        "user,item,stars",
        "u,i,4",
        "u,i,4",
        " u ,, .5 ,note,more",
        "user,item,stars",
        "",
        None,
        "u;i;4",
        "u,i,1e1",
    ],
    "b": [None, '"u,i",+7.', "user,item,stars"],
    "c": ["u,i,3", "u,i,3"],
}
EXPECTED_LOAD_STATS = [
    ("a", 9, 2, 2, 1, 3, 1, 8.5),
    ("b", 3, 1, 0, 0, 1, 1, 7.0),
    ("c", 2, 0, 2, 0, 0, 0, 0.0),
]


def make_lines_df(spark, files):
    rows = [(file_name, line) for file_name, lines in files.items() for line in lines]
    return make_df(
        spark, reversed([(10 * i, *row) for i, row in enumerate(rows)]), LINES_SCHEMA
    )


def test_ratings_are_loaded_verbatim_and_bad_lines_quarantined(spark, tmp_path):
    loaded_df = loading.load_ratings(make_lines_df(spark, RATING_FILES), str(tmp_path))
    expected = [
        (10, "a", "u", "i", 4),
        (20, "a", "u", "i", 4),
        (30, "a", " u ", "", 0.5),
        (100, "b", '"u', 'i"', 7),
    ]
    assert_rows_equal(loaded_df, expected)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")),
        [
            (70, "a", "u;i;4", "short"),
            (80, "a", "u,i,1e1", "bad_rating"),
            (110, "b", "user,item,stars", "bad_rating"),
        ],
    )


def test_strict_load_fails_before_writing(spark, tmp_path):
    with pytest.raises(loading.BadLineError, match="Line 70 of a was rejected: short"):
        loading.load_ratings(
            make_lines_df(spark, RATING_FILES), str(tmp_path), strict=True
        )
    assert not list(tmp_path.iterdir())


def test_survey_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "a": [
            "Respondent,Country,Salary,SalaryType,Country",
            '1,"A, ""B""", 5,NA,x,y',
            '2,""',
            '3,"open,5',
        ],
        "b": ['"Salary","Country"', "7,C", '"Salary","Country"'],
        "c": ['Country,"Salary', "D,8"],
    }
    assert_rows_equal(
        loading.load_survey(make_lines_df(spark, files), str(tmp_path)),
        [
            (10, "a", "1", 'A, "B"', " 5", "NA"),
            (20, "a", "2", None, None, None),
            (50, "b", None, "C", "7", None),
            (80, "c", None, None, None, None),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")),
        [(30, "a", '3,"open,5', "broken_quoting")],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "incomplete_files")),
        [
            ("b", ["Respondent", "SalaryType"]),
            ("c", ["Respondent", "Country", "Salary", "SalaryType"]),
        ],
    )


def test_load_resumes_without_duplicates_after_failed_commit(spark, store, monkeypatch):
    def raise_os_error(*_):
        raise OSError("stopped")

    lines_df = make_lines_df(spark, RATING_FILES)
    assert loading.load_next_files(lines_df, store, max_files=1) == 1
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "create_text", raise_os_error)
        loading.load_ratings_resumably(lines_df, store)
    assert_rows_equal(loading.get_load_audit(store), EXPECTED_LOAD_STATS[:1])

    assert_rows_equal(
        loading.load_ratings_resumably(lines_df, store, files_per_commit=2),
        EXPECTED_LOAD_STATS,
    )
    assert loading.load_next_files(lines_df, store, max_files=5) == 0
    assert len(store.labels()) == 2 and store.read(loading.REJECTED_LINES).count() == 3


def test_folder_load_ingests_only_new_files_regardless_of_name(store, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "z [1] 100%.csv").write_text("h\nu,i,4\n")
    (input_dir / "empty.csv").touch()
    loading.load_rating_folder(str(input_dir), store)
    (input_dir / "a.csv").write_text("h\nu,i,2\nu,j,3\n")
    audit_df = loading.load_rating_folder(str(input_dir), store)
    assert_rows_equal(audit_df.select("n_loaded", "rating_sum"), [(1, 4.0), (2, 5.0)])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "long.txt").write_text("".join(f"line {i}\n" for i in range(1, 151)))
    (tmp_path / "short.txt").write_text("line 1\n")
    lines_df = read_lines(spark, str(tmp_path)).select("line_id", "raw_line")
    assert_rows_equal(lines_df, [(i, f"line {i}") for i in (1, *range(1, 151))])


def test_ratings_csv_is_read_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'who,what,stars\n"u,1",i,4,extra\nwho,what,stars\n"",,2\nu,i\nu,i,good\n'
    )
    expected = [
        ("u,1", "i", 4.0, None),
        ("", None, 2.0, None),
        ("u", "i", None, None),
        ("u", "i", None, "good"),
    ]
    assert_rows_equal(read_ratings_csv(spark, str(tmp_path)), expected)
    assert read_ratings_csv(spark, str(tmp_path), header=False).count() == 6


def test_repeated_headers_are_dropped_per_file(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "a.csv").write_text("who,what\n" + "u,i\nwho,what\n" * 5)
    (tmp_path / "b.csv").write_text("user,item\nwho,what\nuser,item\n")
    assert_rows_equal(
        read_pairs_csv(spark, str(tmp_path)), [("u", "i")] * 5 + [("who", "what")]
    )


def test_source_scan_count_is_independent_of_commit_count(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines_df = make_lines_df(spark, RATING_FILES)
    for files_per_commit in (1, 10):
        rows_read.value, store = 0, Store(spark, str(tmp_path / str(files_per_commit)))
        audit_df = loading.load_ratings_resumably(
            lines_df.mapInArrow(count_rows, lines_df.schema), store, files_per_commit
        )
        assert_rows_equal(audit_df, EXPECTED_LOAD_STATS)
        assert rows_read.value == 2 * lines_df.count()
