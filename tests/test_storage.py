"""Test that job outputs round-trip exactly, reruns are idempotent and partial writes are never visible."""

import csv
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    explode_outer,
    raise_error,
    rand,
    split,
)

from oddsloom.functions.numbers import PROBABILITY_BOUNDS
from oddsloom.operators import filings
from oddsloom.operators.ranking import keep_latest
from oddsloom.operators.units import conform_editions, conform_long_editions
from oddsloom.plans import collect, compare, hand_entry, ingest, night, table_steps
from oddsloom.plans.inputs_sql import LATEST_CALLS_CTE
from oddsloom.plans.publishers import COLLECTED_PUBLISHERS
from oddsloom.schemas import FORECAST_SCHEMA
from oddsloom.sources.forecast_folder import ForecastFolder, read_templates
from oddsloom.sources.store import KeyedTable, StoredTable, get_error_report_table
from oddsloom.sources.tables import literal_table, read_table
from tests.odd_tables import EDGE_CASE_STRINGS, UNITS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    table,
    utc,
)


def make_key_value_df(spark, rows):
    return literal_table(spark, rows, "key int, value string")


def fail_on_last_partition(df):
    """Append a partition that raises when computed, so a write fails after the other partitions are written."""
    return df.union(
        df.repartition(1).filter(
            raise_error("stopped on purpose").isNull() | (rand() > 2)
        )
    )


def read_csv_records(folder):
    records = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += list(csv.DictReader(file))
    return records


def test_failed_write_preserves_previous_version(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.replace(make_key_value_df(spark, [(1, "old")]))
    with pytest.raises(Exception, match="stopped on purpose"):
        stored_table.replace(
            fail_on_last_partition(make_key_value_df(spark, [(2, "lost")]))
        )
    make_key_value_df(spark, [(2, "unfinished")]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{tmp_path}/whole-000007")
    assert collect_rows(StoredTable(spark, str(tmp_path)).read()) == [(1, "old")]
    stored_table.replace(make_key_value_df(spark, []))
    assert collect_rows(StoredTable(spark, str(tmp_path)).read()) == []
    assert {f"{tmp_path}/whole-000001", f"{tmp_path}/whole-000007"} <= set(
        stored_table.superseded_folders()
    )
    assert not set(stored_table.superseded_folders()) & set(
        stored_table.current_folders()
    )


def test_upserts_replace_all_rows_per_key_and_are_compacted(spark, tmp_path):
    rng, expected = random.Random(2), {}
    for step in range(7):
        updates = {
            key: [(key, f"{step}.{n}") for n in range(rng.randint(1, 3))]
            for key in rng.sample([None, 1, 2, 3], 2)
        }
        keyed_table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
        keyed_table.upsert(make_key_value_df(spark, sum(updates.values(), [])))
        expected.update(updates)
        assert_same_rows(keyed_table.read(), sum(expected.values(), []))
        assert len(keyed_table.current_folders()) <= 3


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    keyed_table.replace(
        spark.range(5000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    for step in range(5):
        keyed_table.upsert(make_key_value_df(spark, [(step % 4, f"step {step}")]))
    assert [
        Path(folder).name.split("-")[0] for folder in keyed_table.current_folders()
    ] == ["whole", "merged", "changes"]
    assert (
        keyed_table.current_folders()[0].endswith("whole-000001")
        and keyed_table.read().count() == 5000
    )
    assert_same_rows(
        keyed_table.read().filter("key < 4"),
        [(step % 4, f"step {step}") for step in range(1, 5)],
    )


def test_forecast_versions_is_idempotent(spark, odd_dir, tmp_path):
    first_run = collect_rows(
        hand_entry.forecast_versions(spark, odd_dir, str(tmp_path))
    )
    hand_entry.forecast_versions(spark, odd_dir, str(tmp_path))
    assert first_run
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/forecast_versions").read(), first_run
    )


def test_forecast_folder_round_trips_edge_case_strings_and_numbers(spark, tmp_path):
    rng = random.Random(4)
    texts = EDGE_CASE_STRINGS + [
        "".join(
            rng.choices(
                ["NA", "'", '"', ",", "\\", "\r", "\n", " ", "\t", "\0", "\ufeff", "é"],
                k=3,
            )
        )
        for _ in range(600)
    ]
    probs = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 5e-324, -7.0]
    rows = [
        (
            rng.choice(texts),
            i,
            rng.choice([None, i]),
            text,
            rng.choice(texts),
            *rng.choices(probs, k=2),
        )
        for i, text in enumerate(texts)
    ]
    assert_same_rows(
        ForecastFolder(spark, str(tmp_path)).replace(
            "odd", literal_table(spark, rows, FORECAST_SCHEMA)
        ),
        rows,
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("job", "feed"),
    [(collect.forecast_from_log, "log"), (collect.forecast_from_coded, "coded")],
)
def test_publisher_writes_sorted_csv_and_overwrites_only_its_own_feed(
    spark, sample_dir, tmp_path, job, feed
):
    folder = ForecastFolder(spark, f"{tmp_path}/forecasts")
    folder.replace(
        feed,
        literal_table(
            spark, [("Stale", 1, None, "Gone", "GO", 0.5, 0.5)], FORECAST_SCHEMA
        ),
    )
    folder.replace(
        "other",
        literal_table(
            spark, [("Other", 1, None, "Velmor", "VL", 0.5, 0.5)], FORECAST_SCHEMA
        ),
    )
    first_run = collect_rows(job(spark, sample_dir, str(tmp_path)))
    assert_same_rows(job(spark, sample_dir, str(tmp_path)), first_run)
    assert_same_rows(
        folder.read().groupBy("feed", "source").count(),
        [(feed, feed.title(), len(first_run)), ("other", "Other", 1)],
    )

    records = read_csv_records(*folder.feed_table(feed).current_folders())
    lines_by_edition = {}
    for i, record in enumerate(records):
        lines_by_edition.setdefault(
            (record["contest_id"], record["edition_id"]), []
        ).append((i, record["unit_name"]))
    assert any(record["p_a"] == "NA" for record in records)
    for lines in lines_by_edition.values():
        assert lines[-1][0] - lines[0][0] + 1 == len(lines)
        assert lines == sorted(
            lines, key=lambda line: (line[1] == "NA", line[1].lower())
        )


def test_comparison_prunes_superseded_partitions(spark, sample_dir, tmp_path):
    editions_df = collect.forecast_from_market(spark, sample_dir, str(tmp_path))
    all_rows = collect_rows(editions_df)
    latest_rows = collect_rows(keep_latest(editions_df, ["contest_id"], "snapshot_id"))
    unflagged_rows = [
        ("Other", 1, edition_id, "Velmor", "VL", 0.5, 0.5) for edition_id in (1, 2)
    ]
    folder = ForecastFolder(spark, f"{tmp_path}/forecasts")
    folder.replace("unmarked", literal_table(spark, unflagged_rows, FORECAST_SCHEMA))
    folder.replace(
        "marked",
        literal_table(spark, unflagged_rows, FORECAST_SCHEMA).selectExpr(
            "*", "edition_id = 1 AS superseded"
        ),
    )
    assert len(latest_rows) < len(all_rows) / 3
    assert_same_rows(folder.read().drop("feed"), all_rows + unflagged_rows * 2)

    # Corrupt the superseded files so that any scan of them fails.
    for path in tmp_path.glob("forecasts/*/*/superseded=true/*.csv"):
        path.write_text("not,the,header\n")
    current_df = folder.read(superseded=False)
    assert "PartitionFilters: [isnotnull(superseded" in get_physical_plan(current_df)
    assert_same_rows(
        current_df.drop("feed"), latest_rows + unflagged_rows + unflagged_rows[1:]
    )
    assert {row.feed for row in current_df.select("feed").distinct().collect()} == {
        "market",
        "unmarked",
        "marked",
    }
    cells_df = compare.compare_folder(spark, sample_dir, str(tmp_path)).filter(
        "source = 'Market'"
    )
    assert cells_df.count() == len({(row[1], *row[3:5]) for row in latest_rows})


def test_edition_without_output_rows_does_not_supersede_earlier_editions(spark):
    rows = [
        (contest, 1, code, 0.4, 0.6)
        for contest in (1, 2)
        for code in ("VL", "VL", "??", None)
    ]
    probs_df = literal_table(
        spark,
        rows,
        "contest_id long, edition_id long, unit_code string, p_b double, p_a double",
    )
    editions_df = literal_table(
        spark,
        [(1, 1), (1, 1), (1, 2), (2, 1), (2, 2)],
        "contest_id long, edition_id long",
    )
    units_df = table(spark, "contest_units", [(1, "VL", "Velmor", None, 2)])
    expected = [
        *[(1, 1, "Velmor", "VL", 0.4, 0.6, True), (2, 1, None, "VL", 0.4, 0.6, False)]
        * 2,
        *[
            (contest, 1, None, code, 0.4, 0.6, contest == 1)
            for contest in (1, 2)
            for code in ("??", None)
        ],
        (1, 2, "Velmor", "VL", None, None, False),
    ]
    for conform in (conform_editions, conform_long_editions):
        assert_same_rows(
            conform(probs_df, units_df, "unit_code", editions_df), expected
        )


@pytest.mark.parametrize(
    ("locale", "names"),
    [
        (
            None,
            ["Eskel", "Orlet", "van Orlet", "VL-1", "Zarn", "Élsmarra", "Östra", "NA"],
        ),
        (
            "UNICODE",
            ["Élsmarra", "Eskel", "Orlet", "Östra", "van Orlet", "VL-1", "Zarn", "NA"],
        ),
        (
            "sv",
            ["Élsmarra", "Eskel", "Orlet", "van Orlet", "VL-1", "Zarn", "Östra", "NA"],
        ),
    ],
)
def test_csv_rows_are_sorted_by_locale_collation(spark, tmp_path, locale, names):
    rows = [
        ("Any", 1, None, None if name == "NA" else name, None, 0.5, 0.5)
        for name in sorted(names)
    ]
    folder = ForecastFolder(spark, str(tmp_path), locale)
    assert_same_rows(
        folder.replace("any", literal_table(spark, rows, FORECAST_SCHEMA)), rows
    )
    assert [record["unit_name"] for record in read_csv_records(tmp_path)] == names


def test_csv_added_to_forecast_folder_is_read_as_source(spark, odd_dir, tmp_path):
    (tmp_path / "forecasts").mkdir()
    (tmp_path / "forecasts" / "guest.csv").write_text(
        "p_a,unit_code,unit_name,contest_id,source,p_b\r\n0.7,VL,Velmor,1,Night Owl\r\n"
    )
    assert collect_rows(compare.compare_folder(spark, odd_dir, str(tmp_path))) == [
        (1, "Night Owl", "Velmor", "VL", 2, 0.7, False)
    ]
    matrix_df = StoredTable(spark, f"{tmp_path}/comparison_matrix").read()
    assert (matrix_df.count(), matrix_df.filter("night_owl = 0.7").count()) == (
        len(UNITS),
        1,
    )


def test_refresh_reports_bad_input_and_is_restartable(
    spark, odd_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        original_replace = ForecastFolder.replace
        patch.setattr(
            ForecastFolder,
            "replace",
            lambda self, feed, df, **kwargs: original_replace(
                self,
                feed,
                fail_on_last_partition(df) if feed == "log" else df,
                **kwargs,
            ),
        )
        with pytest.raises(Exception, match="stopped on purpose"):
            compare.refresh_and_compare(spark, odd_dir, str(tmp_path))
    assert not StoredTable(spark, f"{tmp_path}/comparison_matrix").exists()
    assert_same_rows(
        compare.refresh_and_compare(spark, odd_dir, str(tmp_path)),
        compare.refresh_and_compare(spark, odd_dir),
    )
    assert {publisher.feed for publisher in COLLECTED_PUBLISHERS} <= set(
        StoredTable(spark, f"{tmp_path}/comparison_matrix").read().columns
    )

    expected = {
        "history": {"unreadable stamp"},
        "archive": {
            "no content",
            "BadZipFile",
            "KeyError",
            "no header",
            "missing columns",
        },
        "workbook": {"BadZipFile", "KeyError"},
        "coded": {"no body"},
        "nested": {"no body", "not a whole JSON array"},
        "ranked": {"no body", "no table", "units left out"},
        "script": {"no main script", "script not fetched", "no data in script"},
        "linked": {"no odds link", "dead link", "missing columns"},
    }
    for feed, problems in expected.items():
        assert {
            row.problem.partition(":")[0]
            for row in get_error_report_table(spark, str(tmp_path), feed)
            .read()
            .collect()
        } == problems


def test_dry_run_matches_error_reports_and_all_sources_are_scored(
    spark, odd_dir, tmp_path
):
    compare.refresh_and_compare(spark, odd_dir, str(tmp_path), COLLECTED_PUBLISHERS)
    scores_df = compare.collected_source_scores(spark, odd_dir)
    assert all(
        str(tmp_path) in path for path in spark.table("comparison_matrix").inputFiles()
    )
    reported_errors = [
        (source, *row)
        for source in (
            "Archive",
            "Workbook",
            "Coded",
            "Nested",
            "Ranked",
            "Script",
            "Linked",
        )
        for row in collect_rows(
            get_error_report_table(spark, str(tmp_path), source.lower()).read()
        )
    ]
    assert_same_rows(collect.unreadable_documents(spark, odd_dir), reported_errors)

    (cells_dir,) = StoredTable(spark, f"{tmp_path}/comparison_cells").current_folders()
    expected_sql = f"""WITH {LATEST_CALLS_CTE}
        SELECT source, count(*), avg((p_a - outcome) ** 2), sum(weight * (p_a - outcome) ** 2) / sum(weight),
               avg(-ln(abs(1 - outcome - least(greatest(p_a, {PROBABILITY_BOUNDS[0]}), {PROBABILITY_BOUNDS[1]})))),
               avg((abs(p_a - outcome) < 0.5)::INT)
        FROM '{cells_dir}/*.parquet' JOIN contest_units USING (contest_id, unit_name, unit_code)
             JOIN outcomes USING (contest_id, unit_code)
        WHERE p_a BETWEEN 0 AND 1 GROUP BY source"""
    assert_same_rows(scores_df, run_sql(odd_dir, expected_sql))
    assert {"History", "Archive", "Wrenfield"} <= {
        row.source for row in scores_df.collect()
    }


def test_published_matrix_has_one_column_per_source(spark, odd_dir, tmp_path):
    returned_df = compare.comparison_matrix(spark, odd_dir, str(tmp_path))
    published_df = StoredTable(spark, f"{tmp_path}/comparison_matrix").read()
    assert published_df.columns == [
        *returned_df.columns,
        "coded",
        "na",
        "weight_2",
        "wrenfield_2",
    ]
    assert_same_rows(published_df.select(returned_df.columns), returned_df)
    assert_same_rows(
        compare.publish_matrix(spark, odd_dir, str(tmp_path)), published_df
    )
    unpivoted_rows = [
        (*row[:4], *cell)
        for row in collect_rows(published_df)
        for cell in zip(published_df.columns[4:], row[4:])
    ]
    assert_same_rows(table_steps.matrix_in_long_form(spark, odd_dir), unpivoted_rows)

    key_cols = ["source", "contest_id", "unit_name", "unit_code"]
    cell_stats_df = (
        filings.current_filings(read_table(spark, odd_dir, "filed_forecasts"))
        .groupBy(*key_cols)
        .agg(count_distinct("p_a").alias("n"), F.max("p_a").alias("p_a"))
    )
    assert_same_rows(
        get_error_report_table(spark, str(tmp_path), "comparison_matrix")
        .read()
        .select(key_cols),
        cell_stats_df.filter("n > 1").select(key_cols),
    )
    assert_same_rows(
        published_df.select(*key_cols[1:], "wrenfield_2").filter(
            "wrenfield_2 IS NOT NULL"
        ),
        cell_stats_df.filter("n = 1 AND source = 'wrenfield'").select(
            *key_cols[1:], "p_a"
        ),
    )


def test_templates_round_trip_without_overwriting_existing_files(
    spark, odd_dir, tmp_path
):
    filled_path = tmp_path / "templates" / "file_name=1 & co.csv" / "mine.csv"
    filled_path.parent.mkdir(parents=True)
    filled_path.write_text(
        "source,contest_id,unit_name,unit_code,p_b,p_a\nKestrelOdds,4,Alone,AA,0.25,0.75\n"
    )
    blank_df = hand_entry.blank_template(spark, odd_dir, str(tmp_path))
    hand_entry.blank_template(spark, odd_dir, str(tmp_path))
    unfilled_rows = collect_rows(
        blank_df.filter("source != 'KestrelOdds' OR contest_id != 4")
    )
    written_df = read_templates(spark, f"{tmp_path}/templates").drop("file_name")
    assert_same_rows(
        written_df, [*unfilled_rows, ("KestrelOdds", 4, "Alone", "AA", 0.25, 0.75)]
    )


def test_template_edited_in_place_is_preserved_and_can_be_compared(
    spark, odd_dir, tmp_path
):
    hand_entry.blank_template(spark, odd_dir, str(tmp_path))
    original_paths = set((tmp_path / "templates").glob("*/*.csv"))
    (template_path,) = [
        path
        for path in original_paths
        if "Wrenfield,4,Alone,AA,NA,NA" in path.read_text(encoding="utf-8")
    ]
    filled_bytes = (
        template_path.read_bytes()
        .replace(b"AA,NA,NA", b"AA,0.25,0.75")
        .replace(b"\n", b"\r\n")
    )
    template_path.write_bytes(filled_bytes)
    hand_entry.blank_template(spark, odd_dir, str(tmp_path))
    assert (
        template_path.read_bytes() == filled_bytes
        and set((tmp_path / "templates").glob("*/*.csv")) == original_paths
    )

    (tmp_path / "forecasts").mkdir()
    (tmp_path / "forecasts" / "wrenfield.csv").write_bytes(filled_bytes)
    cells_df = compare.compare_folder(spark, odd_dir, str(tmp_path))
    assert collect_rows(cells_df.filter("p_a IS NOT NULL")) == [
        (4, "Wrenfield", "Alone", "AA", 4, 0.75, False)
    ]
    assert cells_df.filter("weight IS NULL").isEmpty()


def test_every_filed_row_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    problems_df = hand_entry.validate_forecasts(spark, odd_dir, str(tmp_path))
    validated_df = StoredTable(spark, f"{tmp_path}/checked_forecasts").read()
    filed_df = read_table(spark, odd_dir, "filed_forecasts")
    assert_same_rows(validated_df.select(filed_df.columns), filed_df)
    assert validated_df.filter(
        "verdict = 'accepted' AND problems IS NOT NULL"
    ).isEmpty()
    quarantined_df = validated_df.filter("verdict = 'quarantined'").withColumn(
        "problem", explode_outer(split("problems", ","))
    )
    assert_same_rows(
        quarantined_df.groupBy(problems_df.columns[:-1]).count(),
        problems_df.filter("problem != 'missing_unit'"),
    )


def test_upserting_incoming_files_is_order_independent(spark, tmp_path):
    noon = utc(2025, 9, 1, 12)
    evening = utc(2025, 9, 1, 18)
    filed_df = table(
        spark,
        "filed_forecasts",
        [
            (1, 1, source, noon, name, name, 0.5, 0.5)
            for source in "XY"
            for name in "PQ"
        ],
    )
    files = [
        (5, evening, "X", 1, "P", "P", 0.9, 0.1),
        (6, evening, "X", 1, "Q", "Q", 0.8, 0.2),
        (7, noon, "Y", 1, "P", "P", 0.7, 0.3),
    ]
    schema = (
        "file_id bigint, landed_at timestamp, source string, contest_id bigint, "
        "unit_name string, unit_code string, p_b double, p_a double"
    )
    for name, ordered_files in (
        ("forward", [*files, files[0]]),
        ("backward", files[::-1]),
    ):
        store = KeyedTable(spark, f"{tmp_path}/{name}", filings.FORECAST_KEY)
        store.replace(filings.build_initial_store(filed_df))
        for file in ordered_files:
            store.upsert(
                filings.get_forecasts_to_upsert(
                    literal_table(spark, [file], schema), store.read()
                )
            )
        assert_same_rows(
            store.read().select("source", "unit_code", "p_a"),
            [("X", "Q", 0.2), ("Y", "P", 0.5), ("Y", "Q", 0.5)],
        )


def test_invalid_results_files_and_unpaired_responses_are_reported(
    spark, odd_dir, tmp_path
):
    night.called_sets(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        get_error_report_table(spark, str(tmp_path), "results_files")
        .read()
        .select("contest_id", "problem"),
        [
            (1, "outcome is not an integer: 0.5"),
            (1, "outcome is not an integer: 1.0"),
            (1, "missing columns: unit_name"),
            (-3, "missing columns: outcome"),
        ],
    )
    ingest.races_beside_chances(spark, odd_dir, str(tmp_path))
    rejected_df = get_error_report_table(
        spark, str(tmp_path), "unpaired_responses"
    ).read()
    assert collect_rows(
        rejected_df.select("contest_id", "left_length", "right_length")
    ) == [(1, 2, 3)]
