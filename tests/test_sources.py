"""Test table reads and writes. All file contents, including malformed data, are synthetic."""

from __future__ import annotations

import gzip
from datetime import datetime
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelpace.errors import ParcelpaceError, TableError
from parcelpace.session import create_small_dataframe
from parcelpace.sources import keyed_table, location, scratch
from parcelpace.sources.formats import CSV
from parcelpace.sources.ingest import ingest, ingest_with_timestamp_formats
from parcelpace.sources.keyed_table import KeyedTable
from parcelpace.sources.location import Location
from parcelpace.sources.raw import Sources
from parcelpace.sources.schemas import EXPORT_SCHEMAS
from parcelpace.sources.warehouse import Warehouse
from tests.marketplace import (
    EDGE_CASE_TEXTS,
    item,
    generate_dirty_marketplace,
    order,
    review,
)
from tests.support import (
    as_loaded,
    assert_same_rows,
    read_csv_rows,
    get_physical_plan,
    count_scanned_rows,
    stop,
    write_csv_export,
    write_sources,
)

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(',"\\\r\n\t #\0aé🐌', max_size=6), min_size=40, max_size=60))
@example([*EDGE_CASE_TEXTS, None, '"', "\r", "long " * 10_000])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("csv"), CSV)
    rows = [(text, index, index / 7, text) for index, text in enumerate(texts)]
    stored_df = warehouse.write(
        "t", create_small_dataframe(spark, rows, "a string, n int, x double, z string")
    )
    assert sorted(stored_df.collect(), key=lambda row: row.n) == [
        tuple(map(as_loaded, r)) for r in rows
    ]
    _, csv_rows = read_csv_rows(warehouse.location("t").path)
    assert sorted((a, z) for a, _, _, z in csv_rows) == sorted(
        (t or "", t or "") for t in texts
    )


def test_csv_columns_are_resolved_by_header_per_file(spark, tmp_path):
    table_dir = tmp_path / "sellers.csv"
    table_dir.mkdir()
    (table_dir / "plain.csv").write_text(f"{SELLER_HEADER}\ns1,01203,vila,AA\n")
    (table_dir / "windows.csv").write_text(
        '\ufeff"seller_state",extra,seller_city,seller_zip_code_prefix,seller_id\r\n'
        'BB,x,"two\r\nlines",77.0,s2\r\n',
        encoding="utf-8",
    )
    (table_dir / "packed.csv.gz").write_bytes(
        gzip.compress(f'{SELLER_HEADER}\ns3,,"",\n'.encode())
    )
    (table_dir / "header-only.csv").write_text(SELLER_HEADER)
    (table_dir / "empty.csv").touch()
    assert_same_rows(
        Sources(spark, tmp_path)["sellers"],
        [
            ("s1", 1203, "vila", "AA"),
            ("s2", 77, "two\r\nlines", "BB"),
            ("s3", None, None, None),
        ],
    )


def test_csv_headers_are_read_on_executors_regardless_of_file_name(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Location, "first_line", stop)
    names = ["part.csv", "more/part.csv", "100% of é+1.csv"]
    for index, name in enumerate(names):
        file = tmp_path / "sellers.csv" / name
        file.parent.mkdir(exist_ok=True)
        file.write_text(f"{SELLER_HEADER}\ns{index},1,vila,AA\n")
    result_df = Sources(spark, tmp_path)["sellers"].select("seller_id")
    assert_same_rows(result_df, [("s0",), ("s1",), ("s2",)])


def test_misplaced_csv_header_error_reports_file_name(spark, tmp_path):
    table_dir = tmp_path / "sellers.csv"
    table_dir.mkdir()
    (table_dir / "plain.csv").write_text(f"{SELLER_HEADER}\ns1,1,vila,AA\n")
    (table_dir / "titled.csv").write_text(
        f"Our sellers\n{SELLER_HEADER}\ns2,1,vila,AA\n"
    )
    with pytest.raises(TableError, match="titled.csv lacks the required columns"):
        Sources(spark, tmp_path)["sellers"]


@pytest.mark.parametrize("prefix", ["12.5", "none"])
def test_csv_read_fails_on_type_mismatch(spark, tmp_path, prefix):
    (tmp_path / "sellers.csv").write_text(f"{SELLER_HEADER}\ns1,{prefix},vila,AA\n")
    with pytest.raises(
        PySparkException, match=f"seller_zip_code_prefix .* not bigint: {prefix}"
    ):
        Sources(spark, tmp_path)["sellers"].collect()


def test_csv_file_is_split_across_partitions_unless_multiline(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    tables = {
        "order_items": [
            item(f"o{n}", seller_id='the "best", really') for n in range(3000)
        ],
        "order_reviews": [
            review("o", f"r{n}", review_comment_title="a\nb") for n in range(3000)
        ],
    }
    sources = Sources(spark, write_csv_export(tmp_path / "export", tables))
    items_df, reviews_df = sources.for_one_pass(tables).values()
    assert items_df.select(F.spark_partition_id()).distinct().count() > 4
    assert_same_rows(
        items_df.groupBy("seller_id").count(), [('the "best", really', 3000)]
    )
    assert_same_rows(
        reviews_df.groupBy("review_comment_title").count(), [("a\nb", 3000)]
    )


def test_csv_source_is_parsed_once(spark, tmp_path):
    sources = Sources(
        spark, write_csv_export(tmp_path / "export", {"order_items": [item("a")]})
    )
    assert "Scan csv" not in get_physical_plan(sources["order_items"])
    assert sources["order_items"].inputFiles() == sources["order_items"].inputFiles()


def test_ingest_normalizes_timestamp_formats(spark, tmp_path):
    deadlines = [
        "13/02/2018 10:00:00",
        "01/02/2018 10:00:00",
        "02/13/2018 10:00:00",
        None,
    ]
    deadlines += ["14/02/2018 10:00:00", "30/02/2018 10:00:00", "01/02/0000 10:00:00"]
    ambiguous_fields = {"review_answer_timestamp": "01/02/2018 10:00:00"}
    tables = dict.fromkeys(EXPORT_SCHEMAS, ()) | {
        "shop_orders": [order("a", order_approved_at="2018-01-01T13:00:00")],
        "order_items": [
            item("a", n, shipping_limit_date=t) for n, t in enumerate(deadlines)
        ],
        "order_reviews": [
            review("a", "r", "2018-01-07", **ambiguous_fields),
            review("a", "s", "soon"),
        ],
    }
    export = Sources(spark, write_csv_export(tmp_path / "in", tables))
    output_dir = tmp_path / "typed"
    profile = {
        row[1]: row[2:]
        for row in ingest_with_timestamp_formats(
            export, Warehouse(spark, output_dir)
        ).collect()
    }
    min_max = datetime(2018, 2, 1, 10), datetime(2018, 2, 14, 10)
    assert profile["shipping_limit_date"] == ("day_first", 1, 3, 3, *min_max)
    assert profile["order_delivered_carrier_date"] == ("standard", 1, 0, 0, None, None)
    assert profile["review_answer_timestamp"][0] == "month_first"

    ingest_with_timestamp_formats(
        export, Warehouse(spark, output_dir), {"review_answer_timestamp": "day_first"}
    )
    ingested = Sources(spark, output_dir)
    assert ingested["shop_orders"].first().order_approved_at == "2018-01-01 13:00:00"
    assert_same_rows(
        ingested["order_reviews"].select(
            "review_creation_date", "review_answer_timestamp"
        ),
        [("2018-01-07 00:00:00", "2018-02-01 10:00:00"), ("soon", None)],
    )
    with pytest.raises(TableError, match="none of"):
        ingest_with_timestamp_formats(
            export, Warehouse(spark, output_dir), {"order_approved_at": "roman"}
        )


def test_source_file_name_can_be_overridden(spark, tmp_path):
    (tmp_path / "shops_2018.csv").write_text(f"{SELLER_HEADER}\ns1,1,vila,AA\n")
    assert (
        Sources(spark, tmp_path, {"sellers": "shops_2018.csv"})["sellers"].count() == 1
    )
    with pytest.raises(TableError, match="Unknown source tables: shops"):
        Sources(spark, tmp_path, {"shops": "shops_2018.csv"})


def test_missing_sources_and_columns_are_reported_together(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text("seller_id,seller_city,seller_state\n")
    spark.range(1).toDF("product_id").write.parquet(str(tmp_path / "products.parquet"))
    expected = "seller_zip_code_prefix.*product_category_name.*geolocation is missing"
    with pytest.raises(TableError, match=expected):
        Sources(spark, tmp_path).require(["sellers", "products", "geolocation"])


def test_ingest_preserves_csv_export_values(spark, tmp_path):
    tables = generate_dirty_marketplace()
    export = Sources(spark, write_csv_export(tmp_path / "export", tables))
    profile_df = ingest(export, Warehouse(spark, tmp_path / "typed"))
    ingested = Sources(spark, tmp_path / "typed")
    for name, schema in EXPORT_SCHEMAS.items():
        expected = [
            [as_loaded(record.get(column)) for column in schema.names]
            for record in tables[name]
        ]
        assert_same_rows(ingested[name], expected)
    assert_same_rows(
        profile_df.filter("table_name = 'category_translation'").drop("table_name"),
        [
            ("product_category_name", 3, 0, 3, 11),
            ("product_category_name_english", 3, 1, 1, 8),
        ],
    )


def test_ingest_writes_nothing_if_source_is_missing(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text(SELLER_HEADER)
    with pytest.raises(TableError, match="shop_orders is missing"):
        ingest(Sources(spark, tmp_path), Warehouse(spark, tmp_path / "typed"))
    assert not (tmp_path / "typed").exists()


def test_ingest_refuses_to_overwrite_source(spark, tmp_path):
    with pytest.raises(TableError, match="its own source"):
        ingest(
            Sources(spark, write_sources(tmp_path)),
            Warehouse(spark, f"file:{tmp_path}/"),
        )


@pytest.mark.parametrize("few_files", [location.FEW_FILES, 0])
def test_fingerprint_changes_only_when_files_change(
    spark, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr(location, "FEW_FILES", few_files)
    sources = Sources(spark, write_sources(tmp_path, shop_orders=[order("a")]))
    original_fingerprint = sources.fingerprint(["shop_orders"])
    assert sources.fingerprint(["shop_orders"]) == original_fingerprint
    write_sources(tmp_path, shop_orders=[order("a"), order("b")])
    assert sources.fingerprint(["shop_orders"]) != original_fingerprint


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_empty_write_overwrites_existing_table(spark, tmp_path, file_format):
    warehouse = Warehouse(spark, tmp_path, file_format)
    warehouse.write("t", spark.range(5))
    warehouse.write("t", spark.range(0))
    assert warehouse.read("t", spark.range(0).schema).count() == 0


def test_read_rejects_partially_written_table(spark, tmp_path):
    (tmp_path / "t.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(TableError, match="unfinished"):
        Warehouse(spark, tmp_path).read("t", spark.range(0).schema)


@pytest.mark.parametrize("own_file", ["t.csv", "t.csv/notes.txt"])
def test_write_refuses_to_overwrite_user_files(spark, tmp_path, own_file):
    path = tmp_path / own_file
    path.parent.mkdir(exist_ok=True)
    path.write_text("mine")
    with pytest.raises(TableError, match="Refusing to replace"):
        Warehouse(spark, tmp_path, CSV).write("t", spark.range(1))
    assert path.read_text() == "mine"


def test_truncated_json_is_treated_as_missing(spark, tmp_path):
    metadata_file = Location(spark, str(tmp_path)) / "_note.json"
    metadata_file.write_json({"rows": 12})
    assert metadata_file.read_json() == {"rows": 12}
    (tmp_path / "_note.json").write_text('{"rows": 1')
    assert metadata_file.read_json() is None


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    root = scratch.get_checkpoint_root(spark).removeprefix("file:")
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(root in file for file in files)


def test_successive_tables_retains_only_latest_table(spark):
    with scratch.successive_tables("numbers") as materialize:
        first_df = materialize(spark.range(3))
        first_file = Location(spark, first_df.inputFiles()[0])
        second_df = materialize(first_df.selectExpr("id + 1 AS id"))
        second_file = Location(spark, second_df.inputFiles()[0])
        assert not first_file.exists()
        assert_same_rows(second_df, [(1,), (2,), (3,)])
    assert not second_file.exists()


def test_cleanup_removes_temp_dirs_and_preserves_existing_dirs(spark, tmp_path):
    with scratch.materialized(spark.range(3), "numbers") as materialized_df:
        file = Location(spark, materialized_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()
    with pytest.raises(FileExistsError), Location(
        spark, str(tmp_path)
    ).created_for_a_while():
        pass
    assert tmp_path.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_root(configured_session) == "hdfs:///shared"
    with pytest.raises(ParcelpaceError, match=r"spark\.checkpoint\.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        schema = StructType.fromDDL("key int, x string")
        return KeyedTable(
            Location(spark, str(tmp_path)), schema, ["key"], max_change_sets=3
        )

    @pytest.fixture
    def rows(self, spark, table):
        return lambda values: create_small_dataframe(
            spark, values.items(), table.schema
        )

    def test_matches_reference_dict_across_merges_and_compaction(self, table, rows):
        assert not table.exists() and table.read().count() == 0
        expected = {}
        for changes in (
            {1: "a", None: "b"},
            {1: "c", 2: "d"},
            {None: None},
            {None: "e"},
            {2: None},
        ):
            table.merge(rows(changes), deleted=F.isnull("x"))
            expected = {key: x for key, x in (expected | changes).items() if x}
            assert_same_rows(table.read(), expected.items())
        assert len(table.superseded()) == 4

    def test_merge_does_not_rewrite_existing_files(self, table, rows):
        table.replace(rows({1: "a", 2: "b"}))
        original_df = table.read()
        original_files = set(table.location.data_files())
        table.merge(rows({2: "c"}))
        assert original_files < set(table.location.data_files())
        assert_same_rows(original_df, [(1, "a"), (2, "b")])

    def test_empty_merge_writes_nothing(self, table, rows):
        table.replace(rows({1: "a"}))
        table.merge(rows({}))
        assert table.location.names() == ["0000000001-snapshot"]

    def test_small_merges_are_compacted_without_rewriting_snapshot(
        self, spark, table, rows
    ):
        table.replace(
            spark.range(20_000).selectExpr("int(id) AS key", "md5(string(id)) AS x")
        )
        for step in range(6):
            table.merge(rows({0: str(step), step + 1: None}), deleted=F.isnull("x"))
        names = table.location.names()
        assert [name for name in names if "snapshot" in name] == ["0000000001-snapshot"]
        assert len(names) - len(table.superseded()) <= 3
        assert_same_rows(table.read().filter("key <= 6"), [(0, "5")])
        assert table.read().count() == 20_000 - 6

    def test_point_lookups_avoid_full_table_scan(
        self, spark, table, rows, configure, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "ROW_GROUP_BYTES", 20_000)
        table.replace(
            spark.range(50_000).selectExpr("int(id) AS key", "md5(string(id)) AS x")
        )
        table.merge(rows({7: "new"}))
        configure({"spark.sql.adaptive.enabled": "false"})
        result_df = table.around(rows({7: None, 8: None, -1: None}))
        assert count_scanned_rows(result_df) < 5000
        assert_same_rows(result_df.filter("key < 9").drop("x"), [(7,), (8,)])

    def test_uncommitted_write_is_ignored_and_does_not_block_merges(self, table, rows):
        table.replace(rows({1: "a"}))
        no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
        rows({1: "half"}).write.save(
            str(table.location / "0000000002-snapshot"), **no_success_marker
        )
        assert_same_rows(table.read(), [(1, "a")])
        table.merge(rows({2: "b"}))
        assert_same_rows(table.read(), [(1, "a"), (2, "b")])
