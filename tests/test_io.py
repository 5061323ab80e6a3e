"""Sources and sinks: record exchange, CSV exports and uploaded lists."""

import datetime as dt
import os

from pyspark.sql import functions as F

from letterlag.session import SHUFFLE_CLEANUP_CONF, materialize, scratch_folder
from letterlag.sources.stay_lists import (read_csv_rows, read_stay_ids_csv, read_stay_ids_text,
                                          read_stay_ids_xlsx, read_xlsx_rows, unusable_lists)
from xlsx import workbook


def test_text_lists(spark, tmp_path):
    folder = tmp_path / "txt"
    folder.mkdir()
    # Made-up uploaded list: padded, blank, signed, decimal, junk and CR lines.
    (folder / "list_1.txt").write_text("12\n007\n\n0\n-3\n1.0\nabc\n 99 \r\n", encoding="utf-8")
    rows = read_stay_ids_text(spark, str(folder)).select("line_no", "stay_no").collect()
    assert sorted((r.line_no, r.stay_no) for r in rows) == [(1, 12), (2, 7), (4, 0), (8, 99)]


def test_text_list_numbers_survive_several_splits(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    (folder / "list_2.txt").write_text("".join(f"{i}\n" for i in range(1, 20001)), encoding="utf-8")
    small = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_stay_ids_text(spark, str(folder))
        assert df.rdd.getNumPartitions() > 1 or df.count() == 20000
        assert df.where(F.col("line_no") != F.col("stay_no")).count() == 0
        assert df.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", small)


def test_csv_lists_pick_the_stay_column(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up uploads: a recognised header in any case, and one without a stay column.
    (folder / "list_1.csv").write_text(
        '"commentaire","NUMERO_SEJOUR"\n"a,b","12"\n"","  7 "\n"","x"\n"",""\n', encoding="utf-8")
    (folder / "list_2.csv").write_text('"commentaire","IPP"\n"","5"\n', encoding="utf-8")
    rows = read_stay_ids_csv(spark, str(folder)).collect()
    assert sorted((os.path.basename(r.source_file), r.line_no, r.stay_no) for r in rows) == [
        ("list_1.csv", 1, 12), ("list_1.csv", 2, 7)]
    bad = [os.path.basename(r.source_file) for r in unusable_lists(read_csv_rows(spark, str(folder))).collect()]
    assert bad == ["list_2.csv"]


def test_workbook_lists_read_the_first_sheet(spark, tmp_path):
    folder = tmp_path / "xlsx"
    folder.mkdir()
    first = [["commentaire", "Numéro de séjour"], [None, "1000000001"], ["x", " 42 "], [None, None],
             [None, "4.5"]]
    second = [["venue"], ["77"]]
    (folder / "list_1.xlsx").write_bytes(workbook(first, second))
    (folder / "list_2.xlsx").write_bytes(workbook([["IPP"], ["3"]]))
    rows = read_stay_ids_xlsx(spark, str(folder)).collect()
    assert sorted((os.path.basename(r.source_file), r.line_no, r.stay_no) for r in rows) == [
        ("list_1.xlsx", 1, 1000000001), ("list_1.xlsx", 2, 42)]
    bad = [os.path.basename(r.source_file) for r in unusable_lists(read_xlsx_rows(spark, str(folder))).collect()]
    assert bad == ["list_2.xlsx"]


def test_csv_quoted_value_with_carriage_return(spark, tmp_path):
    folder = tmp_path / "csvcr"
    folder.mkdir()
    # Made-up upload whose value kept a CR inside its quotes.
    (folder / "list_3.csv").write_bytes(b'"commentaire","sejour"\n"","123\r"\n"","4"\n')
    rows = read_stay_ids_csv(spark, str(folder)).collect()
    assert sorted((r.line_no, r.stay_no) for r in rows) == [(1, 123), (2, 4)]


def test_analysis_export_matches_the_delay_table(spark, sf_small):
    from letterlag.plans import jobs
    from letterlag.plans.analysis import period_analysis
    from letterlag.sources.tables import HospitalTables
    exported = jobs.write_analysis_csv(spark, sf_small)
    delays = period_analysis(HospitalTables(spark, sf_small)).delays
    names = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]
    expected = {
        (str(r.stay_no), r.validated_on.strftime("%d/%m/%Y"), r.discharged_on.strftime("%d/%m/%Y"),
         str(r.send_delay), str(r.validated_on.weekday()), names[r.validated_on.weekday()])
        for r in delays.collect()}
    got = {(r.stay_no, r.validation_date, r.discharged_on, r.send_delay, r.weekday_no, r.weekday_name)
           for r in exported.collect()}
    assert got == expected and len(expected) > 0
    assert exported.columns == ["patient_no", "stay_no", "source", "discharged_on", "gateway_sent_on",
                                "ehr_sent_on", "validated_on", "specialty", "send_delay", "validation_delay",
                                "validation_to_send", "validation_date", "weekday_no", "weekday_name"]
    assert {t for _, t in exported.dtypes} == {"string"}


def test_missing_stays_are_numbered(spark, sf_small):
    from letterlag.plans import jobs
    exported = jobs.write_missing_ids_csv(spark, sf_small)
    assert exported.dtypes == [("pos", "bigint"), ("numero_sejour", "bigint")]
    rows = exported.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert [r.numero_sejour for r in rows] == sorted(r.numero_sejour for r in rows)


def test_large_csv_lists_are_split_and_quoted_ones_read_whole(spark, tmp_path):
    # Made-up lists: odd names, a byte order mark, carriage returns, blank lines and invalid UTF-8.
    plain = b'\xef\xbb\xbf"comment","sejour"\r\n"a, b","1"\r\n\r\n\xff,2\r\n' + b"".join(b'"",%d\n' % k for k in range(3, 5000))
    (tmp_path / "a [1] x.csv").write_bytes(plain)
    (tmp_path / "b.csv").write_bytes(b'"comment","sejour"\n"say ""yes""\n","8"\n5" wide,"9"\n')
    (tmp_path / "empty.csv").write_bytes(b"")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = read_stay_ids_csv(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    lists = {name: sorted((r.line_no, r.stay_no) for r in found if r.source_file.endswith(name)) for name in ("x.csv", "b.csv")}
    assert lists["x.csv"] == [(1, 1), *((k + 1, k) for k in range(2, 5000))]
    assert lists["b.csv"] == [(1, 8), (2, 9)]
    assert len(found) == 5001


def test_csv_values_may_hold_line_feeds(spark, tmp_path):
    # Made-up upload: a quoted line feed around a value and inside a comment.
    (tmp_path / "list_1.csv").write_bytes(b'"commentaire","sejour"\n"","123\n"\n"two\nlines","4"\r\n"","5"\n')
    rows = read_stay_ids_csv(spark, str(tmp_path)).collect()
    assert sorted((r.line_no, r.stay_no) for r in rows) == [(1, 123), (2, 4), (3, 5)]


def test_workbook_cells_without_references(spark, tmp_path):
    import io
    import re
    import zipfile
    from letterlag.sources.stay_lists import workbook_rows
    with zipfile.ZipFile(io.BytesIO(workbook([["x", "venue"], ["y", "7"]]))) as z:
        files = {n: z.read(n) for n in z.namelist()}
    sheet = "xl/worksheets/sheet1.xml"
    files[sheet] = re.sub(rb' r="[A-Z]*[0-9]+"', b"", files[sheet])
    with zipfile.ZipFile(tmp_path / "list_1.xlsx", "w") as z:
        for name, content in files.items():
            z.writestr(name, content)
    assert workbook_rows((tmp_path / "list_1.xlsx").read_bytes()) == [(1, ["x", "venue"]), (2, ["y", "7"])]


def test_unreadable_delivery_values_are_rejected_with_reasons(spark, tmp_path):
    from letterlag.sources.tables import load_deliveries
    # Made-up log as text: a good row, a bad stay number and day, and nulls.
    raw = spark.createDataFrame([("GW1", "12", "2024-03-04"), ("GW2", "12x", "2024"), ("GW3", None, None)],
                                "DOCUMENT_ID string, stay_no string, sent_on string")
    rows = load_deliveries(raw, str(tmp_path)).orderBy("document_id").collect()
    assert [(r.document_id, r.stay_no, r.sent_on, r.valid, r.reasons) for r in rows] == [
        ("GW1", 12, dt.date(2024, 3, 4), True, []), ("GW2", None, None, False, ["sent_on", "stay_no"]),
        ("GW3", None, None, True, [])]
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert [(r.document_id, r.stay_no, r.sent_on) for r in rejects] == [("GW2", "12x", "2024")]


def test_missing_extract_columns_are_all_named(spark):
    import pytest
    from letterlag.plans.extracts import delays_from_extracts
    rows = spark.createDataFrame([(1,)], "Sejour long")
    with pytest.raises(ValueError, match="letters: sejour.*deliveries: role"):
        delays_from_extracts(rows, rows, {"stay_no": "sejour"}, {"stay_no": "Sejour", "recipient_role": "role"})


def test_scratch_tables_are_gone_after_their_block(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with scratch_folder(spark, "scratch-test") as folder:
        assert materialize(spark.range(10).repartition(3), f"{folder}/numbers").count() == 10
        assert os.path.exists(folder.removeprefix("file:"))
    assert not os.path.exists(folder.removeprefix("file:"))
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == before
