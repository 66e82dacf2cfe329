"""Test listing, reading and auditing of landing directories. The corrupt files are synthetic."""

import gzip

import pytest

from callsieve.operators import layouts, repairs
from callsieve.operators.cleaning import normalize, with_record_hash
from callsieve.schema import RAW_SCHEMA, RECORD_FIELDS
from callsieve.sources import heads, landing
from callsieve.sources.landing import (
    list_batch_sizes,
    list_batches,
    read_batches,
    read_delivery,
    read_headers,
    read_lines,
)
from callsieve.sources.tables import create_local_dataframe
from tests.support import (
    HEADER,
    assert_same_rows,
    make_call,
    make_csv_line,
    collect_dicts,
    make_raw_df,
    collect_rows,
    write_files,
)

SINGLE_CALL_CSV = f"{HEADER}\n{make_csv_line()}\n"
EDGE_CASE_FILE_NAMES = [
    "a b.csv",
    "p%20q.csv",
    "ñ+x.csv",
    "g[1].csv",
    "g1.csv",
    "{h}*?.csv",
    "k=v.csv",
]
IGNORED_PATHS = [
    "x.txt",
    "x.CSV",
    "x.csv.tmp",
    "_x.csv",
    "_k=v.csv",
    ".x.csv",
    "state=held/x.csv",
    "folder.csv/x.csv",
]


def make_sparse_row(source_file: str, **fields: str) -> tuple:
    return tuple(fields.get(name) for name in RECORD_FIELDS) + (source_file,)


def test_only_visible_top_level_csv_files_are_listed_as_batches(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "in [box] 1%",
        dict.fromkeys(EDGE_CASE_FILE_NAMES + IGNORED_PATHS, SINGLE_CALL_CSV)
        | {"empty.csv": ""},
    )
    sizes = dict(collect_rows(list_batch_sizes(spark, landing_dir)))
    assert sizes == dict.fromkeys(EDGE_CASE_FILE_NAMES, len(SINGLE_CALL_CSV)) | {
        "empty.csv": 0
    }
    expected = [
        tuple(make_call(source_file=name).values()) for name in EDGE_CASE_FILE_NAMES
    ]
    assert_same_rows(collect_rows(read_delivery(spark, landing_dir).rows), expected)


@pytest.mark.parametrize(
    "name",
    ["a.txt", "a.csv._COPYING_", "plain.gz", "plain.bz2", "_a.csv", "10:00", "real.gz"],
)
def test_explicit_file_path_is_read_regardless_of_name(spark, tmp_path, name):
    write_files(
        tmp_path, {f"sub/{name}": SINGLE_CALL_CSV, "sub/neighbour.csv": SINGLE_CALL_CSV}
    )
    (tmp_path / "sub/real.gz").write_bytes(gzip.compress(SINGLE_CALL_CSV.encode()))
    assert collect_dicts(read_delivery(spark, tmp_path / "sub" / name).rows) == [
        make_call(source_file=name)
    ]


def test_read_delivery_handles_colon_in_file_name(spark, tmp_path):
    delivery = read_delivery(
        spark,
        write_files(
            tmp_path, dict.fromkeys(["cdr_10:00.csv", "g[1].csv"], SINGLE_CALL_CSV)
        ),
    )
    assert_same_rows(
        collect_rows(delivery.rows.select("source_file")),
        [("cdr_10:00.csv",), ("g[1].csv",)],
    )


def test_listing_raises_when_input_has_no_readable_batch(spark, tmp_path):
    write_files(tmp_path, dict.fromkeys(IGNORED_PATHS, SINGLE_CALL_CSV))
    with pytest.raises(FileNotFoundError, match="holds no CSV batch"):
        list_batches(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="does not exist"):
        list_batches(spark, tmp_path / "nowhere")
    with pytest.raises(FileNotFoundError, match="holds no CSV batch"):
        list_batch_sizes(spark, tmp_path)


SCHEMA_DRIFT_FILES = {
    "bom.csv": "﻿call_id,cost_usd\r\nK1,1\r\n\r\n \t\r\nK2,2\rK3,3",
    "blank_first.csv": '\n  \n"cost_usd",extra,"call_id"\n1,x,K1\ncost_usd,extra,call_id\n',
    "case.csv": "CALL_ID, customer_id,call_type\nK1,A1, sms \n",
    "twice.csv": "call_id,call_type,call_id,cost_usd,COST_USD\nK1,SMS,K2,1,2\n",
    "ragged.csv": 'call_id,customer_id\nK1\nK2,A2,surplus\n,\n"",""\n#K3,A3\n',
    "quotes.csv": 'call_id,customer_id\n"K,\\"1\\"",A"1\nK2,"line one\nline two",A3\n',
    "headerless.csv": "K1,A1\nK2,A2\n",
    "semicolons.csv": "call_id;customer_id\nK1;A1\n",
    "header_only.csv": "call_id,,call_id\n",
    "blank.csv": " \n\n",
    "empty.csv": "",
}


@pytest.fixture
def drifted(spark, tmp_path):
    return list_batches(spark, write_files(tmp_path, SCHEMA_DRIFT_FILES))


@pytest.mark.parametrize("files_per_scan", [4, landing.MAX_FILES_PER_SCAN])
def test_each_file_is_parsed_with_its_own_header(
    spark, drifted, monkeypatch, files_per_scan
):
    monkeypatch.setattr(landing, "MAX_FILES_PER_SCAN", files_per_scan)
    delivery = read_batches(spark, drifted)
    assert delivery.rows.dtypes == [(name, "string") for name in RAW_SCHEMA.names]
    assert delivery.headers.count() == len(SCHEMA_DRIFT_FILES)
    assert_same_rows(
        collect_rows(delivery.rows),
        [
            *(
                make_sparse_row("bom.csv", call_id=f"K{n}", cost_usd=str(n))
                for n in (1, 2, 3)
            ),
            make_sparse_row("blank_first.csv", call_id="K1", cost_usd="1"),
            make_sparse_row("blank_first.csv", call_id="call_id", cost_usd="cost_usd"),
            make_sparse_row("case.csv", call_type=" sms "),
            make_sparse_row("twice.csv", call_type="SMS"),
            make_sparse_row("ragged.csv", call_id="K1"),
            make_sparse_row("ragged.csv", call_id="K2", customer_id="A2"),
            make_sparse_row("ragged.csv"),
            make_sparse_row("ragged.csv"),
            make_sparse_row("ragged.csv", call_id="#K3", customer_id="A3"),
            make_sparse_row("quotes.csv", call_id='K,"1"', customer_id='A"1'),
            make_sparse_row("quotes.csv", call_id="K2", customer_id="line one"),
            make_sparse_row("quotes.csv", call_id='line two"', customer_id="A3"),
            make_sparse_row("headerless.csv"),
            make_sparse_row("semicolons.csv"),
        ],
    )


@pytest.mark.parametrize(
    ("text", "rows"), [("", 0), ("a,b\n", 0), ("a,b\n1,2\n3,4\n", 2)]
)
def test_read_delivery_handles_file_with_no_expected_columns(
    spark, tmp_path, text, rows
):
    delivery = read_delivery(spark, write_files(tmp_path, {"a.csv": text}))
    assert collect_rows(delivery.rows) == [make_sparse_row("a.csv")] * rows


def test_read_delivery_handles_line_with_huge_field_count(spark, tmp_path):
    delivery = read_delivery(
        spark,
        write_files(tmp_path, {"a.csv": "call_id\nK1" + "," * 1_100_000 + "\nK2\n"}),
    )
    assert_same_rows(
        collect_rows(delivery.rows),
        [
            make_sparse_row("a.csv", call_id="K1"),
            make_sparse_row("a.csv", call_id="K2"),
        ],
    )


def test_corrupt_lines_are_preserved_by_reader_and_reported_by_audit(spark, tmp_path):
    text = 'call_id,customer_id\nK1,"\n\0\0\n\x0b\x0c\n\x1a'
    batches = list_batches(spark, write_files(tmp_path, {"a.csv": text}))
    expected = [
        make_sparse_row("a.csv", call_id="K1", customer_id='"'),
        *(make_sparse_row("a.csv", call_id=x) for x in ("\0\0", "\x1a")),
    ]
    assert_same_rows(collect_rows(read_batches(spark, batches).rows), expected)
    malformed_df = layouts.malformed_lines(
        read_headers(spark, batches), read_lines(spark, batches)
    )
    assert_same_rows(
        collect_rows(malformed_df),
        [("a.csv", 3, 2, 1, "\0\0"), ("a.csv", 5, 2, 1, "\x1a")],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", ["late.csv", "late.txt"])
def test_header_after_first_block_is_detected_and_not_read_as_data(
    spark, tmp_path, name
):
    write_files(tmp_path, {name: "\n" * 9_000 + SINGLE_CALL_CSV})
    assert collect_dicts(read_delivery(spark, tmp_path / name).rows) == [
        make_call(source_file=name)
    ]


def test_header_profile_compares_names_exactly(spark, drifted):
    profiles = {
        name: column_lists
        for name, *column_lists in layouts.header_profile(
            read_headers(spark, drifted)
        ).collect()
    }

    def get_missing_fields(*present_fields):
        return [field for field in RECORD_FIELDS if field not in present_fields]

    assert profiles["bom.csv"] == [
        ["call_id", "cost_usd"],
        [],
        get_missing_fields("call_id", "cost_usd"),
    ]
    assert profiles["blank_first.csv"][:2] == [
        ["cost_usd", "extra", "call_id"],
        ["extra"],
    ]
    assert profiles["case.csv"][1:] == [
        ["CALL_ID", " customer_id"],
        get_missing_fields("call_type"),
    ]
    assert profiles["header_only.csv"] == [
        ["call_id", "", "call_id"],
        [""],
        get_missing_fields("call_id"),
    ]
    assert (
        profiles["blank.csv"] == profiles["empty.csv"] == [[], [], get_missing_fields()]
    )


def test_fallback_returns_same_headers_when_arrow_cannot_access_files(
    spark, drifted, monkeypatch
):
    assert heads.can_read_heads(drifted)
    assert not heads.can_read_heads([heads.BatchFile("unknown://host/a.csv", "a.csv")])
    arrow_headers = collect_rows(read_headers(spark, drifted))
    monkeypatch.setattr(landing, "can_read_heads", lambda batches: False)
    assert_same_rows(collect_rows(read_headers(spark, drifted)), arrow_headers)


def test_header_drift_has_one_row_per_layout(spark, drifted):
    summary_df = layouts.header_drift(
        read_headers(spark, drifted), read_lines(spark, drifted)
    )
    drift = {first_file: metrics for first_file, _, *metrics in summary_df.collect()}
    assert len(drift) == 9
    assert drift["blank.csv"] == [2, 0, 0, 10, False, False]
    assert drift["quotes.csv"] == [2, 8, 0, 8, False, False]
    assert drift["blank_first.csv"] == [1, 2, 1, 8, False, True]
    assert drift["twice.csv"] == [1, 1, 1, 7, True, False]


def test_unexpected_values_are_linked_to_their_record(spark, tmp_path):
    files = {
        "a.csv": f'note,{HEADER},note\n" x, y",{make_csv_line()},z,surplus\n,{make_csv_line()}\n',
        "plain.csv": SINGLE_CALL_CSV,
    }
    delivery = read_batches(
        spark, list_batches(spark, write_files(tmp_path, files)), with_cells=True
    )
    record_hash = (
        with_record_hash(normalize(make_raw_df(spark, [make_call()])))
        .first()
        .record_hash
    )
    assert_same_rows(
        collect_rows(layouts.unexpected_values(delivery.headers, delivery.rows)),
        [
            ("a.csv", record_hash, 1, "note", " x, y"),
            ("a.csv", record_hash, 12, "note", "z"),
        ],
    )


def test_column_mapping_recovers_fields_after_schema_drift(spark, drifted):
    mapping_df = create_local_dataframe(
        spark,
        [
            ("case.csv", ",", True, 1, "call_id"),
            ("case.csv", ",", True, 2, None),
            ("headerless.csv", ",", False, 2, "customer_id"),
            ("semicolons.csv", ";", True, 1, "call_id"),
            ("semicolons.csv", ";", True, 2, "customer_id"),
            ("blank_first.csv", ",", True, 2, None),
        ],
        "source_file string, delimiter string, has_header boolean, column_position int, suggested_field string",
    )
    assert_same_rows(
        collect_rows(
            repairs.remapped_rows(
                read_headers(spark, drifted), read_lines(spark, drifted), mapping_df
            )
        ),
        [
            make_sparse_row("case.csv", call_id="K1", call_type=" sms "),
            make_sparse_row("headerless.csv", customer_id="A1"),
            make_sparse_row("headerless.csv", customer_id="A2"),
            make_sparse_row("semicolons.csv", call_id="K1", customer_id="A1"),
        ],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_multi_block_reads_preserve_rows_and_line_numbers(spark, tmp_path):
    edge_cases = {7: "", 11: "short", 13: f"{make_csv_line()},extra", 17: HEADER}
    lines = ["", HEADER] + [
        edge_cases.get(number % 20, make_csv_line(call_id=f'"K,{number}"'))
        for number in range(300)
    ]
    batches = list_batches(
        spark,
        write_files(tmp_path, {"a.csv": "\n".join(lines), "b.csv": "\r\n".join(lines)}),
    )
    assert read_lines(spark, batches).select("block").distinct().count() > 10
    assert read_batches(spark, batches).rows.count() == 2 * sum(map(bool, lines[2:]))
    malformed_field_counts = {"short": 1, edge_cases[13]: 11}
    assert_same_rows(
        collect_rows(
            layouts.malformed_lines(
                read_headers(spark, batches), read_lines(spark, batches)
            )
        ),
        [
            (name, line_number, 10, malformed_field_counts[line], line)
            for name in ("a.csv", "b.csv")
            for line_number, line in enumerate(lines, 1)
            if line in malformed_field_counts
        ],
    )


def test_query_plan_does_not_grow_with_file_or_layout_count(spark, tmp_path):
    def count_plan_lines(num_files: int) -> int:
        rotated_headers = [
            ",".join(RECORD_FIELDS[n % 10 :] + RECORD_FIELDS[: n % 10])
            + f",extra_{n}\n"
            for n in range(num_files)
        ]
        landing_dir = write_files(
            tmp_path / str(num_files),
            {f"{n}.csv": header for n, header in enumerate(rotated_headers)},
        )
        return (
            read_delivery(spark, landing_dir)
            .rows._jdf.queryExecution()
            .sparkPlan()
            .toString()
            .count("\n")
        )

    assert count_plan_lines(2) == count_plan_lines(60)
