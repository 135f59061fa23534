import json

import pytest

from casemart.cli import main
from tests.support import assert_matches_sql, sorted_column_values
from tests.vendor_files import deliver, encode_record


def test_load_inbox_reads_quality_rules_from_file(spark, store, tmp_path, capsys):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps(
            [
                {
                    "number": "9",
                    "description": "No prescriber",
                    "violation": "md_npi IS NULL",
                }
            ]
        )
    )
    deliver(
        tmp_path,
        "batch-1",
        [
            encode_record({"case_id": "bad"}),
            encode_record({"case_id": "good", "md_npi": "1"}),
        ],
    )
    main(
        [
            "load-inbox",
            "--store",
            store.folder.root,
            "--inbox",
            str(tmp_path),
            "--rules",
            str(rules_path),
        ]
    )
    assert "batch-1" in capsys.readouterr().out
    main(
        [
            "show",
            "qc_failed",
            "--store",
            store.folder.root,
            "--save",
            str(tmp_path / "failed"),
        ]
    )
    assert sorted_column_values(spark.read.parquet(str(tmp_path / "failed"))) == ["bad"]


def test_score_accepts_calibrated_config_and_rejects_unknown_config(store, messy_dir):
    path_args = ["--store", store.folder.root, "--data", messy_dir]
    with pytest.raises(SystemExit, match="no rule config"):
        main(["score", *path_args, "--config", "v2"])
    main(["calibrate", *path_args, "--new-config", "v2"])
    main(["score", *path_args, "--config", "v2"])
    assert not store.read("audit_queue").isEmpty()

    main(
        [
            "set-limit",
            "shared_phone_surnames",
            "1",
            "--store",
            store.folder.root,
            "--config",
            "v2",
        ]
    )
    main(["trial", *path_args, "--config", "v2"])
    assert (
        not store.read("trial_changes")
        .filter("rules_gained = array('R-100')")
        .isEmpty()
    )


def test_predict_scores_all_active_cases_with_saved_model(store, messy_dir):
    path_args = ["--store", store.folder.root, "--data", messy_dir]
    with pytest.raises(ValueError, match="no logistic model"):
        main(["predict", *path_args])
    for command in ("train", "refresh-flags", "predict"):
        main([command, *path_args])
    active_cases_sql = "SELECT DISTINCT case_id FROM case_extract WHERE is_latest IS NOT FALSE AND case_id IS NOT NULL"
    predictions_df = store.read("predictions_logistic").filter(
        "probability BETWEEN 0 AND 1"
    )
    assert (
        assert_matches_sql(
            predictions_df.select("case_id"), active_cases_sql, messy_dir
        )
        > 0
    )


def test_query_command_runs_named_query(spark, messy_dir, tmp_path):
    main(
        ["query", "fpl_bunching", "--data", messy_dir, "--save", str(tmp_path / "out")]
    )
    assert sorted_column_values(
        spark.read.parquet(str(tmp_path / "out")), "cutoff"
    ) == [250, 400, 500]


def test_sql_command_registers_views_and_functions(spark, messy_dir, tmp_path):
    statement = """
        SELECT DISTINCT normalize_address(addr1) AS address, trigram_similarity(addr1, 'St Main') AS similarity
        FROM active_cases WHERE addr1 = '1 MAIN ST.'"""
    main(["sql", statement, "--data", messy_dir, "--save", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [("1MAINST", 0.8)]
