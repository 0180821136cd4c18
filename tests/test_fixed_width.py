"""Test reading and writing fixed-width files. The corrupt files are synthetic."""

import json

import pyarrow as pa
import pytest
from pyspark.sql.datasource import GreaterThan, StringContains

from tests.compare import collect_sorted_rows
from tests.made_up import make_admission
from wardlink.sources.fixed_width import read_fixed_width, write_fixed_width
from wardlink.sources.fixed_width_source import (
    LAYOUT_FILE,
    FilteringReader,
    FixedWidthReader,
)
from wardlink.sources.registers import read_register

DEATHS_SCHEMA = pa.schema({"lopnr": pa.int64(), "ulorsak": pa.string()})


def write_delivery(folder, records, **layout):
    widths = {"lopnr": 4, "spare": 1, "ulorsak": 5, "dodsdat": 8}
    (folder / LAYOUT_FILE).write_text(json.dumps({"widths": widths, **layout}))
    (folder / "deaths.txt").write_bytes(records)
    return str(folder)


def read_all(reader):
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return pa.Table.from_batches(batches).to_pydict()


@pytest.mark.parametrize("table", ["par", "sir_basdata"])
def test_round_trip_with_multiple_partitions_per_file(spark, crowded, tmp_path, table):
    source_df = read_register(spark, crowded, table)
    folder = tmp_path / "a delivery"
    write_fixed_width(source_df, str(folder))
    actual_df = read_fixed_width(spark, str(folder), table, task_bytes=12_000)
    assert actual_df.rdd.getNumPartitions() > 1 + len(list(folder.rglob("*.txt")))
    assert actual_df.dtypes == source_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(source_df)


def test_special_strings_round_trip_and_long_value_widens_only_its_record(
    spark, registers, tmp_path
):
    strings = [None, "", " ", "|", "a| ", "\r\n", "\0", "🙂é", "I60 " * 50_000]
    edge_cases = [make_admission(-(2**63), diagnos=text, op=text) for text in strings]
    source_df = read_register(
        spark, registers(par=[*edge_cases, {}, *[make_admission()] * 1000]), "par"
    )
    write_fixed_width(source_df, str(tmp_path / "out"))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.txt")) < 500_000
    assert collect_sorted_rows(
        read_fixed_width(spark, str(tmp_path / "out"), "par")
    ) == collect_sorted_rows(source_df)


def test_filter_pushdown_is_consistent_across_downstream_queries(
    spark, crowded, tmp_path, plan_of
):
    source_df = read_register(spark, crowded, "par")
    folder = str(tmp_path / "out")
    write_fixed_width(source_df, folder)
    predicate = """alder >= 18 AND indatum < 16600 AND sjukhus IN ('11001', '', NULL) AND op IS NULL
        AND diagnos > 'I' AND mvo != '331'"""
    actual_df = read_fixed_width(spark, folder, "par", predicate)
    plan = plan_of(actual_df)
    assert "331" in plan and ">= 18" not in plan
    for extra_filter in ("kon = '1'", "true"):
        assert (
            collect_sorted_rows(actual_df.filter(extra_filter))
            == collect_sorted_rows(source_df.filter(predicate).filter(extra_filter))
            != []
        )
    union_df = actual_df.filter("alder < 60").union(actual_df.filter("alder >= 60"))
    assert collect_sorted_rows(union_df) == collect_sorted_rows(
        source_df.filter(predicate)
    )


def test_reads_space_padded_records_using_layout_file(spark, tmp_path):
    folder = write_delivery(
        tmp_path, b"  12xI609 20150603\r\n7   x     2015    \r\n", line_end="\r\n"
    )
    deaths_df = read_fixed_width(spark, folder, "dors")
    assert collect_sorted_rows(deaths_df) == [
        (7, None, "2015"),
        (12, "I609", "20150603"),
    ]


def test_filtered_out_records_are_not_decoded(tmp_path):
    folder = write_delivery(tmp_path, b"   1x\xff\xff   20150603\n   2xI609 20150603\n")
    reader = FilteringReader(folder, DEATHS_SCHEMA, 1)
    unsupported_filter = StringContains(("ulorsak",), "I")
    assert list(
        reader.pushFilters([GreaterThan(("lopnr",), 1), unsupported_filter])
    ) == [unsupported_filter]
    assert read_all(reader) == {"lopnr": [2], "ulorsak": ["I609"]}


@pytest.mark.parametrize(
    ("records", "layout", "problem"),
    [
        (b"  12xI609 2015", {}, "ends inside a record"),
        (b"  12xI609 2015060\n ", {}, "does not end where"),
        (b" 1.5xI609 20150603\n", {}, "after byte 0: Failed to parse"),
        (b"  12xI6\xff9 20150603\n", {}, "UTF8"),
        (b"12| xI609 2015060|\n", {"end_mark": "|"}, "ulorsak lacks its end mark"),
        (b"  12\n", {"widths": {"lopnr": 4}}, "no field ulorsak"),
    ],
)
def test_corrupt_file_raises_value_error(tmp_path, records, layout, problem):
    with pytest.raises(ValueError, match=problem):
        read_all(
            FixedWidthReader(
                write_delivery(tmp_path, records, **layout), DEATHS_SCHEMA, 1000
            )
        )
