"""Tests for the CLI that runs a single operator by name."""

import pytest

from callsieve.llm.__main__ import main
from callsieve.sources.tables import create_local_dataframe
from tests.support import collect_rows


def test_writes_operator_output(spark, tmp_path):
    pages_df = create_local_dataframe(
        spark,
        [(1, "u", "<nav>Menu</nav><p>The text.")],
        "page_id long, url string, html string",
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    main(["page_texts", "--data", str(tmp_path), "--output", str(tmp_path / "texts")])
    assert collect_rows(spark.read.parquet(str(tmp_path / "texts"))) == [
        (1, "u", "The text.", 9)
    ]


def test_help_lists_operators_and_omits_private_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        "near_duplicates" in help_text
        and "toxicity" in help_text
        and "_span_report" not in help_text
    )
