"""Small synthetic input tables covering edge cases and malformed rows."""

import csv
import datetime as dt
import io
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crestcast.models.network import Network
from crestcast.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
FIRST_DAY = dt.date(2023, 9, 20)

TERM_WEIGHTS = {"rise": 1, "surge": 3, "fall": -1, "fraud": -3, "hold": 0, "ok": 2}
WATCHLIST = [
    "AAA",
    "AAA",
    "BBB",
    "FLAT",
    "HALT",
    "NEWSONLY",
    "SILENT",
    "OLD",
    "S32",
    "É+1 %",
]
WATCHLIST += ["SPLIT", "REVERSE", "GLITCH", "PLAIN"]

HEADLINES = [
    "Shares rise",
    'Shares "surge", then FALL and fall',
    "fraud-probe\\rise\\",
    " hold\ton ",
    "surprise: no risers",
    "O\N{KELVIN SIGN} riseé2fall 📈",
    "two\nlines\r\nthat rise",
    '"',
    "#rise",
    "",
    None,
    "filler " * 3000 + "surge",
]
BAD_TIMES = [
    None,
    "",
    "pending",
    "2023-02-30 10:00:00",
    "2023-11-06 24:00:00",
    "2023-11-06 10:00",
    "2023-11-06 10:00:00+25:00",
    "2023-11-06Z",
    " 2023-11-06",
    "2023-11-06\n",
]
TIMES_OF_DAY = [
    "",
    " 00:00:00",
    " 16:00:00-05:00",
    " 16:00:00-04:00",
    " 15:59:59-05:00",
    " 21:30:54-04:00",
    "T09:30:00Z",
    " 01:45:00+05:30",
]
BAD_DATES = [
    None,
    "",
    "n/a",
    "2023-02-29",
    "2023-1-05",
    "2023-10-05 ",
    "x\n2020-01-01\ny",
]
BAD_HIGHS = [None, NAN, INF, -INF, 0.0, -1.5]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all edge-case tables to the output directory and return its path."""
    rng = random.Random(7)
    analyst_rows = _news_rows(rng, 900)
    partner_rows = _news_rows(rng, 500)
    return write_tables(
        output_dir,
        analyst_headlines=analyst_rows,
        partner_headlines=partner_rows + analyst_rows[:40],
        daily_prices=_price_rows(rng),
        watchlist=[(ticker,) for ticker in WATCHLIST],
        news_files=_news_files(rng, analyst_rows[:30]),
        price_files=_price_files(rng),
        price_updates=_price_update_rows(rng),
        labeled_headlines=_labelled_headline_rows(rng),
        shard_states=_model_state_rows(),
    )


def write_empty_tables(output_dir: Path) -> str:
    """Write only the sentiment terms and model weights, with all other tables empty."""
    return write_tables(output_dir)


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the given rows, sentiment terms and model weights, with all other tables empty."""
    tables["sentiment_terms"] = list(TERM_WEIGHTS.items())
    tables["model_weights"] = [
        (name, Network.random(seed=seed).weights)
        for seed, name in enumerate(["initial", "served"])
    ]
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema({field: _ARROW_TYPES[dtype] for field, dtype in fields})
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _date(offset: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=offset)


def _price_row(
    file_path: str, date: object, high: float | None, adjustment_factor: float = 1.0
) -> tuple:
    date_str = date.isoformat() if isinstance(date, dt.date) else date
    return (
        file_path,
        date_str,
        19.0,
        high,
        18.0,
        20.0,
        20.0 * adjustment_factor,
        3_000_000_000,
    )


def _random_walk_rows(
    rng: random.Random, file_path: str, offsets: range
) -> list[tuple]:
    rows, high = [], rng.uniform(15, 60)
    for date in map(_date, offsets):
        high *= math.exp(rng.gauss(0, 0.02))
        if date.weekday() < 5:
            reported_high = (
                rng.choice(BAD_HIGHS) if rng.random() < 0.06 else round(high, 2)
            )
            rows.append(
                _price_row(
                    file_path, date, reported_high, rng.choice([0.5] * 9 + [NAN, -1])
                )
            )
    return rows


def _adjusted_price_rows(ticker: str, factors: list[float]) -> list[tuple]:
    """Return 60 daily price rows whose final adjusted-close-to-close ratios are `factors`."""
    daily_factors = enumerate([factors[0]] * (60 - len(factors)) + factors, 60)
    path = f"p/{ticker}.csv"
    slope = ord(ticker[0]) / 100
    return [
        _price_row(path, _date(n), (9 + n * slope) / factor, factor)
        for n, factor in daily_factors
    ]


def _price_rows(rng: random.Random) -> list[tuple]:
    rows = [
        *_random_walk_rows(rng, "p/v1.2/AAA.csv", range(200)),
        *_random_walk_rows(rng, "p/AAA.B.csv", range(50, 60)),
        *_random_walk_rows(rng, "p/BBB.csv", range(20, 190)),
        *_random_walk_rows(rng, "UNWATCHED", range(120)),
        *_random_walk_rows(rng, "p/É+1 %.csv", range(100, 160)),
        *_random_walk_rows(rng, "p/HALT.csv", range(40)),
        *_random_walk_rows(rng, "p/HALT.csv", range(110, 116)),
        *(_price_row("p/HALT.csv", _date(offset), None) for offset in (-9, 125)),
        *(_price_row("p/FLAT.csv", _date(offset), 10.29) for offset in range(60)),
        *(_price_row("p/S31.csv", _date(offset), 5.0) for offset in (0, 30)),
        *(_price_row("p/S32.csv", _date(offset), 5.0) for offset in (0, 31)),
        *(_price_row("p/VOID.csv", _date(offset), NAN) for offset in (0, 3, 40)),
        *_random_walk_rows(rng, "p/OLD.csv", range(-19660, -19600)),
        *_adjusted_price_rows("SPLIT", [0.5, 1, 1, 1]),
        *_adjusted_price_rows("REVERSE", [10, 1, 1]),
        *_adjusted_price_rows("GLITCH", [1, 0.5, 1, 1]),
        *_adjusted_price_rows("PLAIN", [0.98, 1, 1]),
        _price_row("p/ONE.csv", _date(0), 1e-5),
        *(
            _price_row(f"p/{ticker}.csv", bad_date, 9.0)
            for bad_date in BAD_DATES
            for ticker in ("AAA", "NONE")
        ),
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _news_rows(rng: random.Random, count: int) -> list[tuple]:
    tickers = ["AAA"] * 6 + [
        "BBB",
        "FLAT",
        "HALT",
        "NEWSONLY",
        "UNWATCHED",
        "É+1 %",
        "OLD",
    ]
    tickers += ["aaa", " AAA", "", None]
    rows = []
    for i in range(count):
        ticker = rng.choice(tickers)
        offset = rng.choice(
            [rng.randrange(-30, 210), rng.choice([47, 48, 195, 196, 197])]
        )
        if ticker == "OLD":
            offset = rng.randrange(-19640, -19600)
        published_at = f"{_date(offset)}{rng.choice(TIMES_OF_DAY)}"
        if rng.random() < 0.08:
            published_at = rng.choice(BAD_TIMES)
        publisher = rng.choice(["Wire", "Desk, Ltd.", "wire", "", None])
        url = rng.choice([None, f"https://news.example/{i}"])
        rows.append(
            (str(i % 700), rng.choice(HEADLINES), url, publisher, published_at, ticker)
        )
    return [*rows, *rows[:50], (None,) * 6]


def _to_csv(rows: list[tuple], line_end: str) -> str:
    buffer = io.StringIO()
    single_line_rows = [
        row for row in rows if not any("\n" in str(field) for field in row)
    ]
    csv.writer(buffer, lineterminator=line_end).writerows(single_line_rows)
    return buffer.getvalue()


def _news_files(rng: random.Random, duplicate_rows: list[tuple]) -> list[tuple]:
    malformed_csv = (
        '\n1,cut\n   \n,,,,,\n2,rise,u,p,2023-11-06,AAA,late\n3,"",u,p,2023-11-06,"AAA"'
    )
    return [
        (
            "n/a/one.csv",
            "analyst",
            "a,b\n"
            + _to_csv(_news_rows(rng, 150) + duplicate_rows, "\n")
            + malformed_csv,
        ),
        (
            "n/two + 100%.csv",
            "partner",
            "\r\n" + _to_csv(_news_rows(rng, 100), "\r\n") + "\r\n",
        ),
        ("n/header.csv", "partner", "no,title,link,source,time,symbol"),
        ("empty.csv", "analyst", ""),
    ]


def _price_files(rng: random.Random) -> list[tuple]:
    def generate_csv(offsets: range, line_end: str) -> str:
        return _to_csv(
            [row[1:] for row in reversed(_random_walk_rows(rng, "", offsets))], line_end
        )

    malformed_csv = (
        '2024-01-10,null,#N/A,,1e400,+.5e1,"1,204"\n2024-01-11,1,2\n\n'
        '"2024-01-12",1, 2,3d,0x4,5.,12.5\nn/a,1,2,3,4,5,9223372036854775808\n'
        "2024-01-13,1,2,3,4,5,-6,late"
    )
    return [
        (
            "f/v1.2/AAA.A.csv",
            "d,o,h,l,c,ac,v\n" + generate_csv(range(100), "\n") + malformed_csv,
        ),
        ("f/É+1 %.csv", "Day\r\n" + generate_csv(range(10, 70), "\r\n") + "\r\n"),
        ("f/HEAD.csv", "d,o,h,l,c,ac,v\n"),
        ("f/EMPTY.csv", ""),
    ]


def _price_update_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for update_id in rng.sample(range(1000), 90):
        received_at = dt.datetime(2025, 1, rng.randint(1, 3), 23, tzinfo=dt.UTC)
        file_path = rng.choice(
            ["p/AAA.csv", "p/AAA.B.csv", "p/HALT.csv", "p/FRESH.csv"]
        )
        date = rng.choice(
            [*map(_date, (-20, 48, 49, 75, 80, 197, 202, 203)), "n/a", None]
        )
        high = rng.choice([*BAD_HIGHS, 12.5, 30.0, 31.0, 44.0])
        rows.append((update_id, received_at, *_price_row(file_path, date, high)))
    return rows + rows[:15]


def _labelled_headline_rows(rng: random.Random) -> list[tuple]:
    labels = ["bearish", "bullish", "bullish", "Bullish", "unsure", None]
    return [(i, rng.choice(HEADLINES), rng.choice(labels)) for i in range(120)]


def _model_state_rows() -> list[tuple]:
    a, b, c = (Network.random(seed=seed).weights.tolist() for seed in range(3))
    invalid_weights = [
        None,
        [],
        a[:100],
        [*a, 0.0],
        *([*a[:-1], value] for value in (None, NAN, INF, -INF)),
    ]
    return [
        *[
            (1, 1, 0, a),
            (1, 1, 0, a),
            (1, 1, 1, b),
            (1, 1, 100, c),
            (1, 1, 3, None),
            (1, 2, 0, b),
        ],
        *(
            (2, 1, shard_no, weights)
            for shard_no, weights in enumerate(invalid_weights)
        ),
        (2, 1, 0, None),
    ]
