"""Tests for reading delimited files. All file contents are synthetic, and many are intentionally malformed."""

from datetime import UTC, datetime

import pytest

from modelmill.datasets import credit, wine
from modelmill.jobs import wine_deliveries
from modelmill.jobs.wine_deliveries import MergedWineTable
from modelmill.plans import features, ingest
from modelmill.sources.delimited import (
    DelimitedFiles,
    FileLayout,
    get_accepted_rows,
    read_lines,
    get_rejected_rows,
)
from modelmill.sources.tables import read_table
from modelmill.sources.versions import VersionedTable
from tests.support import make_line_rows, shuffled_columns, write_rows

CODED_HEADER = ",".join(["", *(f"X{number}" for number in range(1, 24)), "Y"])


@pytest.fixture
def scan(spark, tmp_path):
    def scan_files(files, layout):
        write_rows(tmp_path, "wine_lines", reversed(make_line_rows(files)))
        return DelimitedFiles.scan(
            read_table(spark, str(tmp_path), "wine_lines"), layout
        )

    return scan_files


def values(df, *columns):
    return [tuple(row) for row in df.orderBy("line_id").select(*columns).collect()]


def make_account_row(account_id, limit=1000, sex=1, education=1, marriage=1, target=0):
    return ",".join(
        map(str, [account_id, limit, sex, education, marriage, *[7] * 19, target])
    )


def test_parses_only_finite_ascii_decimals_as_numbers(scan):
    valid_cells = {
        " 1 ": 1.0,
        "1e3": 1000.0,
        '" 7.5 "': 7.5,
        "+.5": 0.5,
        "-7.": -7.0,
        "1E+2": 100.0,
        "007": 7.0,
    }
    invalid_cells = [
        "",
        "x",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "2f",
        "0x1A",
        "7,4",
        "<0.01",
        "７",
        "1e999",
        "1 2",
        "\t1",
        ".",
    ]
    invalid_cells += ["-", "1.2.3", "1-2", "9" * 400]
    files = scan(
        {"f": ["a;b", *(f"{cell};0" for cell in [*valid_cells, *invalid_cells])]},
        FileLayout(";", {"a": ["a"]}),
    )
    assert values(get_accepted_rows(files.parse()), "a") == [
        (value,) for value in [*valid_cells.values(), *[None] * len(invalid_cells)]
    ]


@pytest.mark.parametrize("separator", ["\t", "|", "^"])
def test_supports_custom_separators(scan, separator):
    lines = [line.replace(";", separator) for line in ["a;b", "1;2", '"x;y";3']]
    files = scan({"f": lines}, FileLayout(separator, {"b": ["b"]}))
    assert values(get_accepted_rows(files.parse()), "b") == [(2,), (3,)]


def test_parses_each_file_using_its_own_header(scan):
    files = scan(
        {
            "a-red.csv": [
                '"alcohol";"pH";"quality"',
                "9;3;5",
                "",
                "   ",
                '"alcohol";"pH";"quality"',
                "10",
            ],
            "b-white.csv": [
                "quality;remark;alcohol;alcohol;ph",
                '6;"' + 'a;""b"" ' * 20_000 + '";11;12;3',
            ],
        },
        wine.LAYOUT,
    )
    expected = [(9.0, 3.0, 5.0, 0), (10.0, None, None, 0), (11.0, None, 6.0, 1)]
    assert (
        values(get_accepted_rows(files.parse()), "alcohol", "ph", "quality", "color")
        == expected
    )
    assert files.files_lacking("ph").collect() == [("b-white.csv",)]


def test_reports_rejection_reasons_for_lines_and_files(scan):
    files = scan(
        {
            "a-red.csv": ["alcohol;quality", '9;"5', "9;5;1", '"9;5";1'],
            "b-RED.csv": ["alcohol", "9"],
        },
        wine.LAYOUT,
    )
    reasons = [(2, "open_quote"), (3, "too_many_cells"), (6, "bad_file_name")]
    assert values(get_rejected_rows(files.parse()), "line_id", "reason") == reasons
    assert sorted(files.rejected_files().collect()) == [("b-RED.csv", "bad_file_name")]
    assert values(
        get_accepted_rows(files.parse()), "line_id", "alcohol", "quality"
    ) == [(4, None, 1.0)]


def test_recovers_valid_columns_from_malformed_header(scan):
    headers = {
        "a-red.csv": 'alcohol;quality;size 5" cask',
        "b-red.csv": '"pH;"a;b";"quality";alcohol',
    }
    lines = {"a-red.csv": ["9;5;1", "10;6"], "b-red.csv": ["3;0;7;11"]}
    files = scan(
        {name: [header, *lines[name]] for name, header in headers.items()}, wine.LAYOUT
    )
    assert values(get_accepted_rows(files.parse()), "alcohol", "quality", "ph") == [
        (9, 5, None),
        (10, 6, None),
        (11, 7, None),
    ]
    assert dict(files.damaged_headers().collect()) == headers


def test_embedded_header_detection_requires_full_cell_match(scan):
    lines = [
        "Unnamed: 0,Y,X1,LIMIT_BAL",
        'id,y,"Limit_Bal"',
        "limit_bal?,1,20,30",
        "Unnamed: 0,Y,X1",
    ]
    accepted_df = get_accepted_rows(scan({"export.csv": lines}, credit.LAYOUT).parse())
    assert values(accepted_df, "line_id", "limit_bal", credit.TARGET) == [
        (3, 20.0, 1.0),
        (4, None, None),
    ]


def test_infers_layout_from_headers(spark, tmp_path):
    files = {
        "a.csv": [",ID,X1,Y", "0,1,2,3"],
        "b.csv": ['Unnamed: 0,"new column",limit, ', "0,4,5,6"],
    }
    write_rows(tmp_path, "credit_lines", make_line_rows(files))
    lines_df = read_table(spark, str(tmp_path), "credit_lines")
    accepted_df = get_accepted_rows(
        DelimitedFiles.scan(
            lines_df, FileLayout.discover(lines_df, ",", {"X1": "limit"})
        ).parse()
    )
    assert accepted_df.columns == ["line_id", "file_name", "limit", "Y", "new column"]
    assert sorted(accepted_df.collect()) == [
        (2, "a.csv", 2, 3, None),
        (4, "b.csv", 5, None, 4),
    ]


def test_unions_files_with_unknown_layouts_by_column_name(spark, tmp_path):
    write_rows(
        tmp_path,
        "wine_lines",
        make_line_rows({"a": ["pH;fixed acidity", "3;7", '"'], "b": ["age;pH", "2;4"]}),
    )
    write_rows(tmp_path, "credit_lines", make_line_rows({"c": ["ID,age,Y", "1,40+,x"]}))
    union_df = ingest.discovered_files_read(spark, str(tmp_path))
    assert sorted(
        union_df.select(
            "source_table", "pH", "fixed acidity", "age", "ID", "Y"
        ).collect()
    ) == [
        ("credit_lines", None, None, "40+", 1, "x"),
        ("wine_lines", 3, 7, None, None, None),
        ("wine_lines", 4, None, "2", None, None),
    ]


def test_cleaning_deduplicates_before_replacing_invalid_values(
    spark, tmp_path, results
):
    lines = [
        make_account_row(1, sex=2),
        make_account_row(2, sex=2),
        make_account_row(3, sex=9),
        make_account_row(4, "?"),
        make_account_row(5, 5, 2, 0, 0),
    ]
    files = {
        "a.csv": [CODED_HEADER, *lines],
        "no_target.csv": ["X1", "5"],
        "empty.csv": [CODED_HEADER],
    }
    write_rows(tmp_path, "credit_lines", make_line_rows(files))

    clean_df = ingest.credit_export_clean(spark, str(tmp_path), results.folder)
    assert values(clean_df, "line_id", "sex", "education", "marriage") == [
        (2, 2, 1, 1),
        (4, 2, 1, 1),
        (6, 2, 4, 3),
    ]
    assert results.read("files_without_target").collect() == [("no_target.csv",)]
    missing_stats = (
        results.read("missing_counts").filter("column_name = 'limit_bal'").first()
    )
    assert (missing_stats.row_count, missing_stats.missing_count) == (6, 1)
    assert sorted(ingest.credit_cleaning_audit(spark, str(tmp_path)).collect()) == [
        ("a.csv", 5, 1, 1, 3, 2),
        ("empty.csv", 0, 0, 0, 0, 0),
        ("no_target.csv", 1, 0, 1, 0, 0),
    ]


@pytest.mark.parametrize(
    ("table", "query", "column"),
    [
        ("credit_lines", ingest.credit_export_clean, credit.TARGET),
        ("credit_lines", features.credit_feature_selection, credit.TARGET),
        ("wine_lines", features.wine_model_table, "quality"),
    ],
)
def test_error_names_target_column_missing_from_all_files(
    spark, tmp_path, table, query, column
):
    write_rows(tmp_path, table, make_line_rows({"a-red.csv": ["X1", "5"]}))
    with pytest.raises(ValueError, match=f"no file has the column '{column}'"):
        query(spark, str(tmp_path))


def test_read_lines_preserves_order_across_input_splits(
    spark, tmp_path, session_setting
):
    contents = {
        "a.csv": [f"line {number}" for number in range(3000)],
        "b.csv": ["header", "", "last"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    session_setting("spark.sql.files.maxPartitionBytes", "4096")
    lines = values(read_lines(spark, str(tmp_path)), "line_id", "line_text")
    assert lines == list(enumerate(contents["a.csv"] + contents["b.csv"], start=1))


class TestDeliveries:
    @pytest.fixture
    def deliver(self, spark, tmp_path):
        def add_file(name, alcohol_values, first_id, month):
            rows = make_line_rows(
                {name: ["alcohol", *alcohol_values]},
                first_id,
                datetime(2025, month, 1, tzinfo=UTC),
            )
            write_rows(tmp_path, "wine_lines", rows, name)
            return read_table(spark, str(tmp_path), "wine_lines")

        return add_file

    def test_upserts_late_arriving_files_idempotently(
        self, deliver, results, session_setting
    ):
        session_setting("spark.sql.session.timeZone", "America/Los_Angeles")
        merged_table = MergedWineTable(results)
        assert merged_table.merge_new_files(
            deliver("a-red.csv", ["7", "8", "x"], 100, month=3)
        ) == ["2025-03"]
        deliver("b-red.csv", ["7e0", "NA"], 10, month=1)
        lines_df = deliver("c-red.csv", ["9", "7"], 200, month=3)
        assert merged_table.merge_new_files(lines_df) == ["2025-01", "2025-03"]
        assert merged_table.merge_new_files(lines_df) == []
        expected = [(11, 7.0, 3), (12, None, 2), (102, 8.0, 1), (201, 9.0, 1)]
        assert values(merged_table.read(), "line_id", "alcohol", "copies") == expected

    @pytest.mark.parametrize("listed_files", [0, 1000])
    def test_merge_processes_only_new_files_and_affected_rows(
        self, deliver, results, monkeypatch, listed_files
    ):
        merged_table = MergedWineTable(results)
        captured = {}
        merged_table.merge_new_files(
            deliver("a-red.csv", ["7", "8", "9"], 100, month=3)
        )
        original_scan = DelimitedFiles.scan
        original_touched_by = MergedWineTable.touched_by

        def spy_scan(lines_df, layout):
            captured["files"] = {row.file_name for row in lines_df.collect()}
            return original_scan(lines_df, layout)

        def spy_touched_by(*args):
            affected_df = original_touched_by(*args)
            captured["stored"] = values(affected_df, "alcohol"), shuffled_columns(
                affected_df
            )
            return affected_df

        monkeypatch.setattr(wine_deliveries, "MAX_LISTED_FILES", listed_files)
        monkeypatch.setattr(DelimitedFiles, "scan", spy_scan)
        monkeypatch.setattr(MergedWineTable, "touched_by", spy_touched_by)
        deliver("b-red.csv", ["8"], 1, month=3)
        merged_table.merge_new_files(deliver("c-red.csv", ["10"], 200, month=3))
        assert captured == {"files": {"b-red.csv", "c-red.csv"}, "stored": ([(8,)], [])}

    def test_merge_is_safe_to_retry_after_ledger_write_failure(
        self, deliver, results, monkeypatch
    ):
        deliver("a-red.csv", ["7"], 1, month=1)
        lines_df = deliver("b-red.csv", ["7"], 10, month=2)
        merged_table = MergedWineTable(results)
        original_write = VersionedTable.write

        def fail_on_second_ledger_entry(table, version, df):
            if table == merged_table.ledger and version == 1:
                raise ConnectionError("stopped by the test")
            original_write(table, version, df)

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(VersionedTable, "write", fail_on_second_ledger_entry)
            merged_table.merge_new_files(lines_df)
        assert values(merged_table.read(), "copies") == [(1,)]
        assert merged_table.merge_new_files(lines_df) == ["2025-02"]
        assert values(merged_table.read(), "copies") == [(2,)]
