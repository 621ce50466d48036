"""Tests for CSV exports whose columns are resolved by header name, using synthetic files."""

import pytest

from cardsift.functions.lines import CSV_HEADER
from cardsift.functions.numbers import is_finite
from cardsift.jobs import exports
from cardsift.sources.history import open_history
from tests.support import assert_same_rows


def test_each_file_is_parsed_with_its_own_header(spark, work, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufeff"Amount",Time,amount\r\n"9999",1,2\r\n,3,\r\n1,x,2\r\n1,2\r\n'
    )
    (tmp_path / "b.csv").write_text("Shop no,Time,Amount\n7,4,5\n\n")
    loaded = exports.LoadedExports(work.output)
    for _ in range(2):
        exports.load_exports(spark, str(tmp_path), loaded)
    df = loaded.rows(spark)
    assert_same_rows(
        df.select(
            "file_name", "line_no", "tx_time", "amount", "v1", *df.columns[-2:]
        ).collect(),
        [
            ("a.csv", 2, 1.0, 9999.0, None, 2.0, None),
            ("a.csv", 3, 3.0, None, None, None, None),
            ("b.csv", 2, 4.0, 5.0, None, None, 7.0),
        ],
    )
    assert_same_rows(
        loaded.bad_lines(spark).collect(),
        [
            ("a.csv", 4, "bad_number", "1,x,2\r"),
            ("a.csv", 5, "field_count", "1,2\r"),
            ("b.csv", 3, "field_count", ""),
        ],
    )
    files = loaded.files(spark).sort("file_name").collect()
    assert [(len(file.missing_columns), file.further_columns) for file in files] == [
        (29, ["amount"]),
        (29, ["Shop no"]),
    ]


def test_positional_reader_reports_file_with_reordered_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CSV_HEADER)
    (tmp_path / "b.csv").write_text(",".join(reversed(CSV_HEADER.split(","))))
    with pytest.raises(FileNotFoundError, match="b.csv does not start with the header"):
        open_history(spark, str(tmp_path))


def test_model_trains_on_arbitrary_columns_and_scores_by_column_name(
    spark, work, tmp_path
):
    lines = [f"{int(i % 5 == 0)},{i % 5},{i % 7},{i}" for i in range(300)]
    (tmp_path / "known.csv").write_text(
        "\n".join(
            ["Class,Risk level,Noise,Time", *lines, "2,0,0,0", "1,NaN,0,0", "oops"]
        )
    )
    (tmp_path / "new.csv").write_text(
        f"Noise,Other,Risk level,Id\n1,,0,{2**60 + 1}\n1,,3,2\n1,,,3"
    )
    (tmp_path / "short.csv").write_text("Noise\n1")
    result = exports.train_on_export(spark, f"{tmp_path}/known.csv", work.model)
    assert (
        result.fit.forest.scaler.feature_names,
        result.fit.rows,
        result.unusable_rows,
    ) == (("Risk level", "Noise"), 300, 3)
    scored_df = exports.score_export(spark, f"{tmp_path}/new.csv", work.model, "Id")
    assert dict(scored_df.select("id", "prediction").collect()) == {
        str(2**60 + 1): 1,
        "2": 0,
    }
    with pytest.raises(ValueError, match="short.csv lacks the columns Risk level"):
        exports.score_export(spark, f"{tmp_path}/short.csv", work.model)
    with pytest.raises(ValueError, match="lacks the columns Class"):
        exports.train_on_export(spark, f"{tmp_path}/new.csv", work.model)


def test_filter_on_all_numeric_columns_casts_each_line_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b,c\n1,2,3\n4,,6\n")
    parsed_df = exports.read_exports(spark, str(tmp_path)).parse(["c", "b", "a"])
    finite_df = parsed_df.selectExpr(
        "numbers[0] AS c", "numbers[1] AS b", "numbers[2] AS a"
    ).filter(is_finite(*"abc"))
    assert (
        finite_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("as array<double>")
        == 1
    )
    assert finite_df.collect() == [(3.0, 2.0, 1.0)]
