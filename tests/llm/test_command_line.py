"""Tests for running an operator from the command line."""

from __future__ import annotations

from parcelpace.llm.__main__ import main
from parcelpace.session import create_small_dataframe
from tests.support import assert_same_rows


def test_job_writes_output(spark, tmp_path):
    # Synthetic test page.
    page = (1, "https://example.org/", "<nav>Menu</nav><article>Hello.</article>")
    pages = create_small_dataframe(
        spark, [page], "page_id long, url string, html string"
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    main(["page_texts", str(tmp_path), str(tmp_path / "out")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), [(*page[:2], "Hello.", 6)]
    )
