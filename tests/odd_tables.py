"""Generate small input tables with edge cases that the sample data does not cover.

All data is synthetic, and much of it is deliberately corrupted. Contest 1 is a typical case, contest 2 has more
units than fit in a 64-bit mask, contest -3 has a negative id, contest 4 has units but no other data, contest 5
has draws that match none of its units, and contest 99 has no units.
"""

import datetime as dt
import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.containers import workbook, make_zip

START_TIME = dt.datetime(2025, 9, 28, 22, 30, tzinfo=dt.UTC)
TOPLINE_PATH = "output/site_data//topline.csv"
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "'NA",
    "NA\n",
    'a "quoted", name',
    "two\r\nlines",
    "back\\slash\\",
    "#first",
    "ÉLSMARRA\xa0",
    "😀",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -0.25, 0.0, 0.5, 1.0, 55.0]
SOURCES = [
    "2021 Map",
    "KestrelOdds",
    "Röstvik Lab",
    "Wrenfield",
    "QZR Desk",
    "wrenfield",
    "Weight",
    "Coded",
    "NA",
]

UNITS = [
    (1, "VL", "Velmor", None, 2),
    (1, "VL-1", "VL-1", "VL", 1),
    (1, "VL-2", "VL-2", "VL", 1),
    (1, "CQ", "Crown Quarter", None, 3),
    (1, "ELS", "Élsmarra", None, 9),
    (1, "NA", "Iskarn, Lower", None, 6),
    *((2, f"U{n}", f"Unit {n}", None, 1 + n % 7) for n in range(70)),
    (-3, "OS", "Ostrane", None, 60),
    (-3, "OS-1", "OS-1", "OS", 1),
    (-3, "VO", "van Orlet", None, 5),
    (4, "AA", "Alone", None, 4),
    (5, "BIG", "Big", None, 9),
    (5, "SM", "Small", None, 1),
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_CONTRACTS_TYPE = pa.list_(
    pa.struct({"contract_name": pa.string(), "last_trade_price": pa.float64()})
)
_COLUMN_TYPES = {
    **dict.fromkeys(["weight", "outcome"], pa.int32()),
    **dict.fromkeys(
        ["p_b", "p_a", "winstate_inc", "winstate_chal", "win"], pa.float64()
    ),
    "forecast_date": pa.date32(),
    "content": pa.binary(),
    "markets": pa.list_(
        pa.struct({"title": pa.string(), "contracts": _CONTRACTS_TYPE})
    ),
}


def write_table(output_dir, table_name, columns, rows):
    def get_column_type(column):
        return _COLUMN_TYPES.get(column) or {
            "_id": pa.int64(),
            "_at": _TIMESTAMP_TYPE,
        }.get(column[-3:], pa.string())

    schema = pa.schema(
        [(column, get_column_type(column)) for column in columns.split()]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        f"{output_dir}/{table_name}.parquet",
    )


def _get_contest_units(contest_id):
    return [
        (code, name)
        for unit_contest_id, code, name, _, _ in UNITS
        if unit_contest_id == contest_id
    ] or [("ZZ", "Nowhere")]


def _random_timestamp(rng):
    return START_TIME + dt.timedelta(
        hours=rng.randrange(90), microseconds=rng.choice([0, 0, 250_000, 999_999])
    )


def _maybe_inject_edge_case(rng, value, edge_cases, rate=0.08):
    return rng.choice(edge_cases) if rng.random() < rate else value


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_ids(rng, count):
    """Sample positive and negative ids from widely spaced clusters."""
    return rng.sample(
        [base * 3_000_000 + offset for base in range(-8, 8) for offset in range(count)],
        count,
    )


def _generate_filed_rows(rng):
    rows = []
    for filing_id in _generate_ids(rng, 70):
        contest_id = rng.choice([1, 1, 1, -3, -3, 2, 99])
        source = rng.choice(SOURCES)
        filed_at = _random_timestamp(rng)
        for code, name in _get_contest_units(contest_id):
            p_a = rng.choice([0.1, 0.3, 0.3, 0.8, 0.8, round(rng.random(), 3)])
            unit_fields = _maybe_inject_edge_case(
                rng,
                name,
                [*EDGE_CASE_STRINGS, name[1:], f" {name.upper()}", "E\u0301lsmarra"],
            ), _maybe_inject_edge_case(rng, code, EDGE_CASE_STRINGS)
            probabilities = _maybe_inject_edge_case(
                rng, round(1.005 - p_a, 3), EDGE_CASE_NUMBERS
            ), _maybe_inject_edge_case(rng, p_a, EDGE_CASE_NUMBERS, 0.15)
            rows += [
                (filing_id, contest_id, source, filed_at, *unit_fields, *probabilities)
            ] * (rng.random() < 0.9)
            rows += [
                (
                    filing_id,
                    contest_id,
                    source,
                    _random_timestamp(rng),
                    *unit_fields,
                    0.5,
                    rng.choice(EDGE_CASE_NUMBERS),
                )
            ] * (rng.random() < 0.06)
    return _add_duplicates(rng, rows)


def _generate_history_rows(rng):
    edge_case_timestamps = [
        None,
        "",
        "pending",
        "25:00:00 1 Oct 2025",
        "10:00:00 31 Sep 2025",
        "9:05:01 3 Sep 2025",
        "09:05:01 3 October 2025",
    ]
    rows = []
    for _ in range(40):
        contest_id = rng.choice([1, 1, 1, -3, -3, 2, 99])
        run_at = _random_timestamp(rng)
        timestamp_str = rng.choice(
            [
                f"{run_at:%H:%M:%S %d %b %Y}",
                f" {run_at:%H:%M:%S}  {run_at.day} {run_at:%b %Y} ".upper(),
            ]
        )
        for _, name in rng.sample(
            _get_contest_units(contest_id),
            (len(_get_contest_units(contest_id)) * 3 + 3) // 4,
        ):
            for _ in range(rng.choice([1, 1, 1, 2])):
                probabilities = (
                    _maybe_inject_edge_case(
                        rng, round(rng.random(), 1), EDGE_CASE_NUMBERS, 0.15
                    )
                    for _ in "ba"
                )
                rows.append(
                    (
                        contest_id,
                        _maybe_inject_edge_case(rng, name, EDGE_CASE_STRINGS),
                        *probabilities,
                        _maybe_inject_edge_case(
                            rng, timestamp_str, edge_case_timestamps
                        ),
                    )
                )
    return _add_duplicates(rng, rows)


def _generate_log_rows(rng):
    unit_names = [
        "ALL",
        "all",
        "Velmor",
        "Velmor CD-1",
        "VL-1",
        "Ostrane CD-1",
        "Élsmarra",
        "Unit 69",
        *EDGE_CASE_STRINGS[:5],
    ]
    candidates = [
        "Ash (Amber)",
        "Bay (Birch)",
        "New (Amber)",
        "Duo (Amber-Birch)",
        "Low (amber)",
        "Cy (Cobalt)",
        None,
    ]
    return [
        (
            line_id,
            rng.choice([1, 2, -3, 99]),
            _maybe_inject_edge_case(rng, _random_timestamp(rng).date(), [None]),
            rng.choice(unit_names),
            rng.choice(candidates),
            _maybe_inject_edge_case(
                rng, rng.randrange(1001) / 10, EDGE_CASE_NUMBERS, 0.2
            ),
        )
        for line_id in _generate_ids(rng, 250)
    ]


def _generate_snapshots(rng):
    titles = [
        f"Which side will carry {name} in the{whitespace}2025 general ballot?"
        for name in ("VL-01", "CQ", "Élsmarra", "NA", "Ostrane")
        for whitespace in (" ", "  ")
    ]
    titles += [
        None,
        "Grand Tally in the 2025 general ballot?",
        "Who wins\nin the 2025 general ballot?",
        "Velmor in the   2025 general ballot?",
    ]

    def generate_market():
        contract_names = [
            "Amber",
            "Birch",
            *rng.sample(["Cobalt", "Amber", None], rng.choice([0, 0, 1])),
        ][rng.random() < 0.1 :]
        contracts = [
            (
                name,
                _maybe_inject_edge_case(
                    rng, rng.randrange(1, 100) / 100, [None, math.nan, 0.0]
                ),
            )
            for name in contract_names
        ]
        return _maybe_inject_edge_case(
            rng,
            (
                rng.choice(titles),
                _maybe_inject_edge_case(
                    rng, contracts, [None, [], [("Amber", 0.0)], [None, *contracts]]
                ),
            ),
            [None],
            0.03,
        )

    snapshots = [
        (
            snapshot_id,
            rng.choice([1, 1, -3, 99]),
            _random_timestamp(rng),
            _maybe_inject_edge_case(
                rng, [generate_market() for _ in range(6)], [None, []]
            ),
        )
        for snapshot_id in _generate_ids(rng, 50)
    ]
    return _add_duplicates(rng, snapshots)


def _generate_draws(rng):
    draw_ids_by_contest = {
        1: [*range(-70, 90), 2**62, -(2**63), 2**63 - 1],
        2: range(1000, 1300, 7),
        -3: range(3),
        99: range(5),
    }
    rows = [(5, draw_id, "Elsewhere", "Amber") for draw_id in range(3)]
    for contest_id, draw_ids in draw_ids_by_contest.items():
        for draw_id in draw_ids:
            swing = rng.gauss(0, 1.5)
            for _, name in _get_contest_units(contest_id):
                winner = _maybe_inject_edge_case(
                    rng,
                    "Amber" if rng.gauss(swing) > 0 else "Birch",
                    [None, "AMBER", "birch", "Amber ", "Cobalt", "(blank)"],
                )
                rows += [
                    (
                        contest_id,
                        draw_id,
                        _maybe_inject_edge_case(
                            rng, name.replace("-", "-0"), [name, "NA", ""]
                        ),
                        winner,
                    )
                ] * (rng.random() < 0.97)
                rows += [
                    (contest_id, draw_id, name, rng.choice(["Amber", "Birch"]))
                ] * (rng.random() < 0.03)
    return _add_duplicates(rng, rows)


def _generate_calls(rng):
    rows = []
    for call_id in _generate_ids(rng, 150):
        contest_id = rng.choice(
            [1, 1, 1, -3, 5, 99, *([2] if rng.random() < 0.1 else [])]
        )
        code = rng.choice(_get_contest_units(contest_id)[:5])[0]
        code = _maybe_inject_edge_case(
            rng, code, [None, code.lower(), code.replace("-", ""), f"-{code}", "-"], 0.2
        )
        rows.append(
            (
                call_id,
                contest_id,
                _random_timestamp(rng),
                code,
                rng.choice([1, 1, 1, 0, 0, None, 2]),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_packed_files():
    draws = {
        1: {
            "J": "Mood",
            "K": "VL-01",
            "L": " VL-1 ",
            "N": "Élsmarra",
            "BN": "Tarn & Co",
            "BO": "Velmor",
        },
        2: {"K": "Amber", "L": "BIRCH", "M": "Amber", "N": " amber "},
    }
    valid_archive = make_zip(
        {
            TOPLINE_PATH: "\ufeffprojected_win_prob,x,state\r\n0.75,,VL\r\n2e-1,,VL-2\r\n\r\n"
            "tbd,,CQ\r\n0.5,,NA\r\n0.75,,VL\r\n.1"
        }
    )
    files = [
        (1, "archive", make_zip({TOPLINE_PATH: "state,projected_win_prob\nZZ,0.1\n"})),
        (1, "archive", valid_archive),
        (1, "archive", valid_archive[:60]),
        (1, "archive", None),
        (2, "archive", make_zip({TOPLINE_PATH: "state,projected_win_prob"})),
        (2, "archive", make_zip({TOPLINE_PATH: ""})),
        (
            -3,
            "archive",
            make_zip(
                {"output/site_data/topline.csv": "state,projected_win_prob\nOS,0.9"}
            ),
        ),
        (-3, "archive", make_zip({TOPLINE_PATH: "state,chance\nOS,0.9"})),
        (99, "archive", valid_archive),
        (1, "workbook", workbook(draws)),
        (
            1,
            "workbook",
            workbook(
                {**draws, 5: {"M": "footer"}, 6: {"K": " "}, 9: {"A": "outside"}},
                shared=False,
            ),
        ),
        (-3, "workbook", workbook({1: {"K": "Ostrane", "L": "Unknown"}})),
        (2, "workbook", workbook({})),
        (2, "workbook", valid_archive),
        (2, "workbook", b"<html>Not found</html>"),
        (99, "workbook", workbook(draws)),
    ]
    return [
        (10 * n, contest_id, kind, f"landing/{n}", START_TIME, content)
        for n, (contest_id, kind, content) in enumerate(files)
    ]


def _generate_text_files(rng):
    def make_record(date, name, p_a, race_id=1):
        return {
            "date": date,
            "amberWinProbability": p_a,
            "birchWinProbability": 0.5,
            "election": {"raceId": race_id, "raceName": name, "electionJson": "{]"},
        }

    header = "source,unit_name,unit_code,p_b,p_a"
    files = [
        (
            1,
            "coded",
            '82,,,,V1\n\n  \nNA,,,, VL ,9\nabc,,,,v2\n1e1,"a,b",,,"CQ"\n50\n,,,,\n82,,,,V1\nNaN,,,,ELS',
        ),
        (-3, "coded", ""),
        (-3, "coded", None),
        (99, "coded", "\ufeff1,,,,O3\r\n"),
        (
            1,
            "nested",
            json.dumps(
                [
                    make_record("2025-9-3", "Velmor 1", 0.25),
                    make_record("20250903", "Élsmarra", None, 2),
                    make_record("2025-09-02", "Velmor", 1),
                ],
                indent=2,
            ),
        ),
        (
            1,
            "nested",
            json.dumps(
                [
                    make_record("2025-09-03", "Velmor", 0.1),
                    make_record("2025-09-03", "Velmor", 0.2),
                    make_record("2025-09-31", "CQ", 1),
                    {"date": "2025-09-03", "election": None},
                    None,
                    {},
                ]
            ),
        ),
        (2, "nested", " [ ] "),
        (
            2,
            "nested",
            json.dumps(
                [
                    make_record("soon", "Unit 1", 0.5),
                    make_record(None, "Unit 2", 0.5),
                    make_record("2025-09", "Unit 2", 0.5),
                ]
            ),
        ),
        (-3, "nested", json.dumps(make_record("2025-09-03", "Ostrane", 0.5))),
        (
            -3,
            "nested",
            json.dumps([make_record("2025-09-03", "Ostrane", 0.5)]) + " trailing",
        ),
        (
            -3,
            "nested",
            json.dumps([make_record("2025-09-03", "Ostrane", 0.5)] * 2)[:-30],
        ),
        (-3, "nested", None),
        (99, "nested", json.dumps([make_record("2025-09-03", "Ostrane 1", 0.5)])),
        (
            1,
            "forecast",
            f'{header}\r\nWrenfield,"Iskarn, Lower",NA,2e-4,.9\r\nNew,"say ""hi""\nthere",,tbd,\r\n'
            ",Velmor,VL,0,1\r\nNew",
        ),
        (
            1,
            "forecast",
            "\ufeffp_a,note,source,unit_code\n0.4,x,Wrenfield,VL\n0.4,x,Wrenfield,VL\ninf,x,QZR Desk,CQ,surplus",
        ),
        (
            -3,
            "forecast",
            f"{header}\nKestrelOdds,Ostrane,OS,0.5,0.5\n2021 Map,Ostrane,OS,1,0\n",
        ),
        (4, "forecast", header),
        (4, "forecast", ""),
        (
            1,
            "results",
            "unit_name,unit_code,outcome\nVelmor,VL,1\nVL-1,VL-1,0\nx,VL1,1\nCQ,CQ,yes\nx,,1",
        ),
        (1, "results", ""),
        (1, "results", "unit_code,outcome\nVL,1\nELS,1\nELS,2"),
        (
            1,
            "results",
            "\ufeffoutcome,unit_code\r\n 1 ,VL-2\r\n0,CQ\r\n0.5,ELS\r\n1.0,VL\r\n0,zz",
        ),
        (1, "results", None),
        (2, "results", "unit_name,unit_code,outcome\n,U69,1"),
        (-3, "results", "unit_name,unit_code\nOstrane,OS"),
        (
            1,
            "export",
            'a,A, a ,a_2,,NA,Win %,QZRIndex,Éé\'s #1,"x,\ny"\ntrue,1,2025-09-03,2025-09-31,NA,x,+1.e3,1,TRUE\n'
            "FALSE,.5,,2025-9-3,,,-2,NaN,1,,,surplus\n",
        ),
        (1, "export", "only,a header"),
        (1, "export", "\n \n"),
        (1, "export", None),
    ]
    return [
        (
            n * 2_000_000 - 9,
            contest_id,
            kind,
            f"landing/{n}",
            _random_timestamp(rng),
            body,
        )
        for n, (contest_id, kind, body) in enumerate(files)
    ]


def _build_ranked_page_html(rows):
    rows_html = "".join(
        f"<TR><td>1<td>{name}<td colspan=5>-<td>{percent}</td><td>{total}"
        for name, percent, total in rows
    )
    ignored_markup = '<!-- <table> --><script>"<table><tr><td>"</script>'
    return f'{ignored_markup}<table><tr><th colspan="9">Title<tr><th>No{rows_html}</table><table><tr><td>Key'


def _generate_site_pages():
    ranked_rows = [
        ("Velmor CD-1 (1) <b>Tipping Point</b>", "&gt;99.9%", "+1,003"),
        ("Élsmarra&nbsp;", "50%", "&ndash;"),
        ("Velmor (2) (x)", "50%", ""),
        ("NA", "75%", "-3 pts"),
        ("Velmor", "75%", "-3"),
        ("", "n/a", "9"),
    ]
    script_page = (
        '<script src="/static/js/2.js"></script><!-- <script src="/static/js/main.old.js"></script> -->'
        "<SCRIPT SRC=/static/js/main.1.js></SCRIPT >"
    )
    script = 'f(`{"National":1,"Velmor CD-2":1e-2,bare:3,"Iskarn, Lower":-40.5,"":7,"Velmor":null,"Velmor":1.2.3}`)}'
    odds_url = "https://files.example/Unit%20Odds.csv?dl=1&v=2"
    link = f'<a href="{odds_url.replace("&", "&amp;")}">'
    odds_csv = (
        '"Odds, rounded",,\n,Amber Odds,Birch Odds\nVelmor 1st,<.5%,about 28 in 100\n'
        " Halvenn CQ ,n/a,99.7%\nNA,1%,2%"
    )
    fetches = [
        (
            1,
            1,
            "ranked",
            "https://r.example/a/b",
            _build_ranked_page_html(ranked_rows)
            + '<a href="../c#top"><a href=""><a name=x><A HREF=//x.example/./d>',
        ),
        (1, 1, "asset", "https://r.example/c", "😀 page"),
        (
            2,
            2,
            "ranked",
            "https://r.example/a/b",
            _build_ranked_page_html(
                [(f"Unit {n}", "50%" if n == 0 else "60%", n or "") for n in range(70)]
            ),
        ),
        (
            3,
            -3,
            "ranked",
            "https://r.example/a/b",
            "<table></table>" + _build_ranked_page_html(ranked_rows),
        ),
        (
            4,
            -3,
            "ranked",
            "https://r.example/a/b",
            "<h1>Not found</h1><script>never closed <a href=x>",
        ),
        (5, -3, "ranked", "https://r.example/a/b", None),
        (6, 1, "script", "https://s.example/maps?view=1", script_page),
        (6, 1, "asset", "https://s.example/static/js/main.1.js", 'f(`{"Velmor":99}`)}'),
        (
            6,
            1,
            "asset",
            "https://s.example/static/js/main.1.js",
            script + ";" * 5000 + 'g({"late":-2.5E+1})}',
        ),
        (6, 1, "asset", "https://s.example/static/js/main.1.js", None),
        (7, 2, "script", "https://s.example/", script_page),
        (8, -3, "script", "https://s.example/", script_page),
        (8, -3, "asset", "https://s.example/static/js/main.1.js", "nothing here"),
        (9, -3, "script", "https://s.example/", "<p>no script"),
        (
            10,
            1,
            "linked",
            "https://l.example/",
            f'{link}{link}<a href="https://files.example/%20Odds2"><a href="https://files.example/%20Odds3">',
        ),
        (10, 1, "asset", odds_url, odds_csv),
        (
            10,
            1,
            "asset",
            "https://files.example/%20Odds2",
            "banner\nname,Birch Odds,Amber Odds\nVelmor 1st,99.5,0.5000000001",
        ),
        (11, 2, "linked", "https://l.example/", link),
        (11, 2, "asset", odds_url, "banner\n,Amber Odds\nUnit 1,5%"),
        (12, -3, "linked", "https://l.example/", link),
        (12, -3, "asset", odds_url, "banner\n,Birch Odds,Amber Odds"),
        (13, -3, "linked", "https://l.example/", "<a href=/about>"),
    ]
    return [
        (n * 3, crawl_id, contest_id, kind, url, START_TIME, body)
        for n, (crawl_id, contest_id, kind, url, body) in enumerate(fetches)
    ]


def _generate_pages():
    bodies = [
        None,
        "",
        "<!DOCTYPE html><p></p>",
        "1 < 2 &amp;amp; &am<b>p; &copy 2025<style>a<b>&amp;</style><script>'</p><a href=no>'</script>&#x1F600;",
        "<a data-href=no title='href=no >' HREF = ' /x?a=1&amp;b=2 ' href=second><abbr href=no>"
        '<a><a href=bare/>x<!-- <a href=no> --><a\nhref="">',
    ]
    return [(n, "https://p.example/", body) for n, body in enumerate(bodies)]


def write_edge_case_tables(output_dir, seed=7):
    """Write all input tables to ``output_dir`` as Parquet and return its path."""
    rng = random.Random(seed)
    manual_calls = [
        (1, "a", "VL1"),
        (1, "a", "VL1"),
        (1, "b", "VL-1"),
        (1, "A", "ELS"),
        (-3, "a", "VO"),
        (-3, "b", "VO"),
        (5, "b", "BIG"),
        (99, "a", "ZZ"),
    ]
    hand_sources = [
        (source, f"{n} & co.csv")
        for n, source in enumerate([*SOURCES[:4], "Never Filed"])
    ]
    file_metadata_columns = "file_id contest_id kind file_path landed_at"
    tables = {
        "contest_units": ("contest_id unit_code unit_name parent_code weight", UNITS),
        "hand_sources": ("source file_name", hand_sources),
        "filed_forecasts": (
            "filing_id contest_id source filed_at unit_name unit_code p_b p_a",
            _generate_filed_rows(rng),
        ),
        "forecast_history": (
            "contest_id unit_name winstate_inc winstate_chal stamp",
            _generate_history_rows(rng),
        ),
        "forecast_log": (
            "line_id contest_id forecast_date unit_name candidate win",
            _generate_log_rows(rng),
        ),
        "market_snapshots": (
            "snapshot_id contest_id taken_at markets",
            _generate_snapshots(rng),
        ),
        "draw_cells": ("contest_id draw_id unit_name winner", _generate_draws(rng)),
        "result_calls": (
            "call_id contest_id called_at unit_code outcome",
            _generate_calls(rng),
        ),
        "manual_calls": ("contest_id side unit_code", manual_calls),
        "packed_files": (f"{file_metadata_columns} content", _generate_packed_files()),
        "text_files": (f"{file_metadata_columns} body", _generate_text_files(rng)),
        "site_pages": (
            "fetch_id crawl_id contest_id kind url fetched_at body",
            _generate_site_pages(),
        ),
        "pages": ("page_id url html", _generate_pages()),
    }
    for table_name, (columns, rows) in tables.items():
        write_table(output_dir, table_name, columns, rows)
    return str(output_dir)
