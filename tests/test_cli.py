"""Test the CLI end to end, from CSV ingestion to the dashboard exports."""

from __future__ import annotations

import pytest

from parcelpace.cli import build_parser, main
from parcelpace.sources.schemas import SOURCE_SCHEMAS
from tests.marketplace import item, order, review, update
from tests.support import read_csv_rows, write_csv_export, write_parquet, write_sources

IN_TRANSIT_FIELDS = {
    "order_status": "shipped",
    "order_delivered_carrier_date": "2018-01-02 08:00:00",
}
TABLES = dict.fromkeys(SOURCE_SCHEMAS, ()) | {
    "shop_orders": [
        order("a", days=12),
        order("b", days=12),
        order("c", None, **IN_TRANSIT_FIELDS),
    ],
    "order_items": [item(order_id, seller_id="s") for order_id in "abc"],
    "order_reviews": [review("a", "r", review_score=1)],
    "order_updates": [update(1, 1, order("c", days=12))],
}


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_batch_pipeline_end_to_end(run, tmp_path):
    csv_dir, typed_dir, output_dir = (
        tmp_path / name for name in ("export", "typed", "out")
    )
    write_csv_export(csv_dir, TABLES)
    (csv_dir / "shops.csv").write_text(
        f"{','.join(SOURCE_SCHEMAS['sellers'].names)}\ns,1,vila,AA"
    )
    assert "review_score" in run(
        "ingest", csv_dir, typed_dir, "--file", "sellers", "shops.csv"
    )
    assert "raw_value" in run("validate", typed_dir, "--strict")
    assert "rows=3, columns=34" in run("extract", typed_dir, output_dir)
    assert "vila" in run("preview", output_dir)
    assert "trimmed=2, cutoff_days=12.0" in run("clean", output_dir)
    assert "severe" in run("explore", output_dir)
    assert "total_ltv_at_risk" in run("impact", output_dir)
    assert "welch_t" in run("hypotheses", output_dir)
    run("report", output_dir, "churn_rate", "eta_accuracy")
    run("export", output_dir)
    prediction_columns = {
        "eta": "predicted_days",
        "late-risk": "late_probability",
        "promise": "promised_days",
    }
    for forecast, column in prediction_columns.items():
        run("train", forecast, output_dir, tmp_path / forecast)
        score_output = run(
            "score", forecast, typed_dir, output_dir, tmp_path / forecast
        )
        assert column in score_output and "|c " in score_output
    expected_outputs = {
        "churn_rate.parquet",
        "orders_master.csv",
        "late_risk_scores.parquet",
    }
    assert expected_outputs < {path.name for path in output_dir.iterdir()}


def test_incremental_and_streaming_commands(run, tmp_path):
    source_dir = write_sources(tmp_path / "sources", **TABLES)
    assert "inserted=1, updated=0, deleted=0" in run(
        "update", source_dir, tmp_path / "out"
    )
    assert "accepted" in run("stream", "order-ingest", source_dir, tmp_path / "out")


def test_reports_read_most_recently_written_fact_table(run, spark, tmp_path):
    source_dir = write_sources(tmp_path / "sources", **TABLES)
    output_dir = tmp_path / "out"

    def read_total_orders(report_name):
        return (
            spark.read.parquet(str(output_dir / f"{report_name}.parquet"))
            .first()
            .total_orders
        )

    run("refresh", source_dir, output_dir)
    run("update", source_dir, output_dir)
    run("explore", output_dir)
    run("export", output_dir)
    assert read_total_orders("yearly_performance") == 3
    assert sorted(
        row[0] for row in read_csv_rows(output_dir / "orders_master.csv")[1]
    ) == ["a", "b", "c"]
    run("clean", output_dir)
    run(
        "report",
        output_dir,
        "buffered_late_rate",
        "--sources",
        source_dir,
        "--years",
        2018,
    )
    assert read_total_orders("buffered_late_rate") == 2


@pytest.mark.parametrize(
    ("command", "variant"),
    [
        ("clean a", "standard"),
        ("extract-and-clean a b", "imputed"),
        ("clean-directly a b", "lenient"),
    ],
)
def test_cleaning_command_default_variant(command, variant):
    assert build_parser().parse_args(command.split()).variant == variant


def test_query_accepts_source_filename_override(run, tmp_path):
    write_parquet(tmp_path / "stars.parquet", "order_reviews", TABLES["order_reviews"])
    override_args = "--file", "order_reviews", "stars.parquet"
    assert "|a " in run("query", "average_reviews", tmp_path, *override_args)


def test_query_writes_csv_output(run, tmp_path):
    source_dir = write_sources(tmp_path / "sources", **TABLES)
    run(
        "query",
        "average_reviews",
        source_dir,
        "--warehouse",
        tmp_path,
        "--format",
        "csv",
    )
    assert (tmp_path / "average_reviews.csv" / "_SUCCESS").exists()


@pytest.mark.parametrize("command", ["query", "report"])
def test_help_describes_available_choices(capsys, command):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert "late rate per year" in capsys.readouterr().out


def test_missing_source_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["refresh", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "shop_orders is missing" in capsys.readouterr().err
