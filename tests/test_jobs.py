import json
from datetime import date
from hashlib import md5
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lotline.cli import main, read_env_file, get_job_variables
from lotline.plans.definitions import substitute_variables, load_definitions
from lotline.sinks.files import write_csv
from lotline.tables import read_table
from tests.comparing import column

NUMBERS = {"name": "numbers", "parameters": {"sql": "SELECT id FROM range(3)"}}


def test_substitutes_variables_and_preserves_literal_dollar_signs():
    definition = {
        "uri": ["${raw}/a", "$raw/b"],
        "regex": r"^\d+$",
        "escaped": "$${raw}",
        "order": 1,
    }
    assert substitute_variables(definition, {"raw": "/r"}) == {
        **definition,
        "uri": ["/r/a", "/r/b"],
        "escaped": "${raw}",
    }
    with pytest.raises(ValueError, match="raw"):
        substitute_variables(definition, {})


def is_even(df, column):
    return F.col(column) % 2 == 0


def test_loads_definitions_recursively(tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "a.json").write_text(json.dumps([{"name": "one"}, {"name": "two"}]))
    (tmp_path / "nested" / "b.json").write_text(json.dumps({"name": "three"}))
    (tmp_path / "notes.txt").write_text("not a job")
    assert [job["name"] for job in load_definitions(tmp_path)] == [
        "one",
        "two",
        "three",
    ]


def test_env_file_provides_layer_paths_and_database_url(tmp_path):
    (tmp_path / ".env").write_text(
        "# SILVER=/unused\nRAW=/raw\nexport DB_NAME='homes'\nDB_HOST = db\nOTHER=x\n"
    )
    variables = get_job_variables(read_env_file(tmp_path / ".env"))
    assert variables.keys() == {"raw", "database_url"}
    assert variables["database_url"].startswith("jdbc:postgresql://db:5432/homes")


def test_cli_runs_csv_to_gold_pipeline_and_example_job(
    spark, small_data, tmp_path, capsys
):
    pytest.importorskip("yaml")
    common_args = [
        f"--{layer}={tmp_path / layer}" for layer in ("raw", "silver", "gold")
    ] + ["--day=2025-08-26"]
    assert main(["silver", *common_args]) == 1
    write_csv(
        read_table(spark, small_data, "listings"),
        str(tmp_path / "raw" / "listings.csv"),
    )
    example_path = Path(__file__).parent.parent / "examples" / "rentals.yaml"
    assert [
        main([*command, *common_args])
        for command in (["silver"], ["gold"], ["run", str(example_path)])
    ] == [0, 0, 0]
    assert "rent_per_city: Success" in capsys.readouterr().out
    assert spark.read.json(str(tmp_path / "gold" / "rent_per_city")).count() > 0
    assert (
        main(
            [
                "query",
                "layer_reconciliation",
                small_data,
                f"--output={tmp_path / 'report'}",
            ]
        )
        == 0
    )
