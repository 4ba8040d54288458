import pytest
from pyspark.errors import PySparkException

from mulescope.operators.cohorts import get_alert_cutoffs
from mulescope.schemas import LEDGER
from mulescope.sources.csv_tables import read_written_csv, write_csv
from mulescope.sources.inputs import InputTables
from tests.tables import make_df, make_transfer, write_csv_file


def test_csv_round_trip_preserves_ids_and_numbers(spark, tmp_path):
    schema = {"account": "string", "amount": "double"}
    ids = [
        "007",
        " a ",
        "",
        None,
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "#x",
        "a\nb",
        "a\r\nb",
        "\t",
        "帳",
    ]
    ids += [
        " ",
        "a\rb",
        "a\r",
        "\x00",
        "\ufeffa",
        "account",
        "null",
        '"a',
        ' "a" ',
        "\u2028",
    ]
    amounts = [0.1 + 0.2, 1e-300, 1.7976931348623157e308, 123456789.12345679, None]
    rows = [(account, amount) for account in ids for amount in amounts]
    path = str(tmp_path / "table.csv")
    write_csv(make_df(spark, schema, rows), path)
    actual = read_written_csv(spark, path, schema).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(rows, key=repr)


def test_write_csv_overwrites_table_only_on_success(spark, tmp_path):
    path = str(tmp_path / "table.csv")
    schema = {"id": "bigint"}
    write_csv(spark.range(5), path)
    write_csv(spark.range(2), path)
    with pytest.raises(PySparkException):
        write_csv(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"), path
        )
    assert read_written_csv(spark, path, schema).count() == 2
    [backup_path] = tmp_path.glob("_replaced/*/table.csv")
    assert read_written_csv(spark, str(backup_path), schema).count() == 5


def test_ledger_columns_are_resolved_by_header_name(spark, tmp_path):
    rows = [make_transfer("01", " b"), make_transfer("a", "b", "N/A", None)]
    header = ["memo", *reversed(LEDGER)]
    write_csv_file(
        tmp_path / "acct_transaction.csv", header, [["x", *row[::-1]] for row in rows]
    )
    ledger_df = InputTables(spark, str(tmp_path)).ledger
    assert ledger_df.collect() == [rows[0], make_transfer("a", "b", None, None)]


def test_non_integer_txn_date_raises(spark, tmp_path):
    write_csv_file(
        tmp_path / "acct_transaction.csv", LEDGER, [make_transfer("a", "b", day="12.5")]
    )
    with pytest.raises(PySparkException, match="txn_date is not an integer: 12.5"):
        InputTables(spark, str(tmp_path)).ledger.collect()


def test_missing_file_or_column_raises(spark, tmp_path):
    write_csv_file(tmp_path / "acct_predict.csv", ["account"], [["a"]])
    inputs = InputTables(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="acct_alert.csv"):
        inputs.alerts.count()
    with pytest.raises(ValueError, match=r"missing columns \['acct'\]"):
        inputs.predict.count()


def test_alert_deduplication_keeps_last_row_in_file_order(spark, tmp_path):
    (tmp_path / "acct_alert.csv").write_text("\ufeffacct,event_date\nA,5\nA,10\nA,7\n")
    [row] = get_alert_cutoffs(InputTables(spark, str(tmp_path)).alerts).collect()
    assert (row.event_date, row.alert_rows) == (7, 3)


def test_malformed_line_raises_even_on_count(spark, tmp_path):
    (tmp_path / "acct_predict.csv").write_text("acct\na\nb,c\n")
    with pytest.raises(PySparkException, match="not 1 fields: b,c"):
        InputTables(spark, str(tmp_path)).predict.count()


def test_directory_read_validates_each_header_and_keeps_rows_equal_to_header(
    spark, tmp_path
):
    table_dir = tmp_path / "acct_predict.csv"
    table_dir.mkdir()
    (table_dir / "1.csv").write_text('"acct",a.b\r\n"acct",a.b\r\n\r\n')
    (table_dir / "2.csv").write_text('"acct",a.b\n#x,\n')
    assert sorted(InputTables(spark, str(tmp_path)).predict.collect()) == [
        ("#x",),
        ("acct",),
    ]
    (table_dir / "3.csv").write_text("a.b,acct\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        InputTables(spark, str(tmp_path)).predict.collect()


def test_large_csv_ledger_is_materialized_as_parquet(spark, tmp_path, as_if_large):
    write_csv_file(tmp_path / "acct_transaction.csv", LEDGER, [make_transfer("a", "b")])
    ledger_df = InputTables(spark, str(tmp_path)).ledger
    assert ledger_df.collect() == [make_transfer("a", "b")]
    assert all(path.endswith(".parquet") for path in ledger_df.inputFiles())
