"""End-to-end CLI tests that run commands in the order an operator would."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    LOAD_TIME,
    append,
    collect_mart_closes,
    make_measures,
    price,
    profile,
    collect_sorted_rows,
    write_files,
    write_tables,
)
from weeklymart.catalog import all_queries
from weeklymart.cli import main
from weeklymart.feeds import COMPANIES, PRICES
from weeklymart.plans.export import read_years
from weeklymart.schemas import STOCK_INFO


@pytest.fixture
def command(spark, store, tmp_path):
    """Return a CLI runner that expands `{mart}` to the store location and `{here}` to the test's temp directory."""
    quote = dict(
        quote_id=1,
        symbol="A",
        trade_date=date(2023, 1, 6),
        **make_measures(),
        received_at=LOAD_TIME,
    )
    watchlist = [dict(list_id=1, symbol="A")]
    write_tables(
        tmp_path / "feeds",
        daily_quotes=[quote],
        company_info=[profile("A")],
        symbol_universe=watchlist,
    )
    return lambda command_line: main(
        [arg.format(mart=store.location, here=tmp_path) for arg in command_line.split()]
    )


def test_list_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())


def test_builds_and_queries_mart_step_by_step(spark, store, tmp_path, command):
    command("extract --feeds {here}/feeds --raw {here}/raw")
    command("transform --raw {here}/raw --stage {here}/stage --strict")
    command("create --stage {here}/stage --mart {mart}")
    command("compact --mart {mart}")
    command("export --data {mart} --target {here}/export --years 2023")
    command("query monthly_bars --data {mart} --out {here}/months")
    assert collect_sorted_rows(
        read_years(spark, f"{tmp_path}/export"), "symbol", "close_price"
    ) == [("A", 10.0)]
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "months"), "month_start", "close_price"
    ) == [(date(2023, 1, 1), 10.0)]


def test_adopts_mart_runs_pipeline_and_upserts(store, command, capsys):
    command("adopt --data {here}/feeds --mart {mart}")
    with pytest.raises(SystemExit, match="already holds a mart"):
        command("adopt --data {here}/feeds --mart {mart}")
    command(
        "run --feeds {here}/feeds --raw {here}/raw --stage {here}/stage --mart {mart} --reclaim"
    )
    assert (
        collect_mart_closes(store) == [("A", 0, 10.0)] and store.retired_folders() == []
    )
    with pytest.raises(SystemExit, match="missing: both"):
        command("run --raw {here}/raw --stage {here}/stage --mart {mart} --wait 0")

    append(store, STOCK_INFO, [price("A", 0, 11.0), price("Z", 0)])
    command("redrive --mart {mart}")
    command("load --mart {mart} --mode upsert")
    assert (
        collect_mart_closes(store) == [("A", 0, 11.0)] and store.parts(STOCK_INFO) == []
    )
    command("retired --mart {mart}")
    assert capsys.readouterr().out.split() == store.retired_folders() != []


def test_bulk_copy_skips_files_ingested_by_stream(store, tmp_path, command):
    csv_by_feed = {
        PRICES: "header\nA,2023-01-06,,,,1,",
        COMPANIES: "header\nA,,,,,,,,,1",
    }
    write_files(
        tmp_path / "stage",
        {f"{feed.stage_prefix}a.csv": content for feed, content in csv_by_feed.items()},
    )
    command("stream --stage {here}/stage --mart {mart}")
    command("copy --stage {here}/stage --mart {mart}")
    assert (
        collect_mart_closes(store) == [("A", 0, 1.0)] and store.parts(STOCK_INFO) == []
    )
