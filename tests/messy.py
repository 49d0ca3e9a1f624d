"""Small synthetic input tables covering every kind of data quality issue, for use in tests."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from barmart.sources.inputs import input_path
from barmart.sources.schemas import INPUT_SCHEMAS
from tests.building import (
    INF,
    NAN,
    LandingRow,
    to_arrow_table,
    day,
    utc_timestamp,
    make_row,
)

POLLED_TICKER = "UVAQIX"

# The last two tickers sort in opposite orders by code point and by UTF-16 code unit.
_REGULAR_TICKERS = [
    "ABC",
    "ABC ",
    " ABC",
    "BRK.B",
    "ÉCU",
    "",
    "A,B",
    'Q"X',
    "NULL",
    "Ｚ",
    "\U0001d400",
]
_LAST_DAY = 403
_BUSINESS_DAYS = [
    day_offset for day_offset in range(-35, _LAST_DAY + 1) if day_offset % 7 < 5
]
_BAD_PRICES = [None, NAN, INF, -INF, 0.0, -4.5]
_SECTORS = [
    "Energy",
    "Energy",
    "Technology",
    "Technology",
    "technology ",
    "Unknown",
    "ALL",
    None,
]


def write_tables(input_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write every input table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = to_arrow_table(rows_by_table.get(name, []), schema)
        pq.write_table(table, input_path(str(input_dir), name))
    return str(input_dir)


def tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    closes = _generate_closes(rng)
    tickers = [*closes, "abc", "écu", "UNPRICED", "INVALID"]
    return {
        "raw_prices": _generate_raw_prices(rng, closes),
        "full_extract": _generate_full_extract(rng, closes),
        "nightly_extracts": _generate_nightly_extracts(rng, closes),
        "security_master": [
            _generate_security_record(rng, ticker)
            for ticker in tickers
            if rng.random() < 0.85
        ],
        "security_changes": [
            (
                change_id,
                *_generate_security_record(
                    rng, rng.choice([*tickers, *[POLLED_TICKER] * 9])
                ),
                _random_timestamp(rng),
            )
            for change_id in range(90)
        ],
        "corporate_actions": [
            _generate_corporate_action(rng, action_id, tickers)
            for action_id in range(300)
        ],
        "feed_responses": [
            _generate_feed_response(rng, response_id, tickers)
            for response_id in range(80)
        ],
        "run_requests": [
            _generate_run_request(rng, request_id, closes) for request_id in range(50)
        ],
    }


def _generate_closes(rng: random.Random) -> dict[str, dict[int, float]]:
    market_returns = {day_offset: rng.gauss(0, 0.012) for day_offset in _BUSINESS_DAYS}

    def walk(day_offsets: list[int], noise: float = 0.012) -> dict[int, float]:
        price, close_by_day = rng.uniform(20, 200), {}
        for day_offset in day_offsets:
            price *= 1 + market_returns.get(day_offset, 0) + rng.gauss(0, noise)
            close_by_day[day_offset] = round(price, 2)
        return close_by_day

    shared_closes = walk(_BUSINESS_DAYS, noise=0.004)
    return {ticker: walk(_BUSINESS_DAYS) for ticker in _REGULAR_TICKERS} | {
        POLLED_TICKER: walk(_BUSINESS_DAYS, noise=0.002),
        "TWIN1": shared_closes,
        "TWIN2": shared_closes,
        "TWIN3": shared_closes,
        "FLAT": dict.fromkeys(_BUSINESS_DAYS, 10.1),
        "STICKY": {
            day_offset: close // 5 + 1
            for day_offset, close in walk(_BUSINESS_DAYS).items()
        },
        "RISING": {day_offset: 50 + day_offset / 3 for day_offset in _BUSINESS_DAYS},
        "FALLING": {day_offset: 500 - day_offset / 3 for day_offset in _BUSINESS_DAYS},
        "HALTED": walk(_BUSINESS_DAYS[:15] + _BUSINESS_DAYS[-20:]),
        "DELISTED": walk(_BUSINESS_DAYS[:70]),
        "WEEKEND": walk([5, 6, 12, rng.choice([13, _LAST_DAY + 1])]),
        "ONEDAY": {_LAST_DAY: 7.0},
        "TWODAYS": {_LAST_DAY - 1: 8.0, _LAST_DAY: 12.0},
    }


def _generate_bar_versions(
    rng: random.Random, ticker: str, day_offset: int, close: float, ingest_day: float
) -> list[LandingRow]:
    """Simulate the rows an unreliable source delivers for one bar, usually a single valid row."""
    valid_row = make_row(
        ticker,
        day_offset,
        close,
        ingest_day,
        high=close + 1,
        low=close - 1,
        volume=rng.randrange(2**33),
    )
    bad_price = rng.choice(_BAD_PRICES)
    fault_cases = [
        [],
        [valid_row, valid_row],
        [valid_row._replace(close=bad_price)],
        [valid_row._replace(**{rng.choice(["open", "high", "low"]): bad_price})],
        [valid_row._replace(high=valid_row.low, low=valid_row.high)],
        [valid_row._replace(volume=rng.choice([None, 0, -1]))],
        [valid_row._replace(close=close * 10)],
        [
            valid_row._replace(
                ingested_at=utc_timestamp(ingest_day + rng.choice([2, 5, 9]))
            )
        ],
        [valid_row, valid_row._replace(close=close + 0.37)],
        [valid_row, valid_row._replace(volume=None)],
        [valid_row._replace(open=NAN), valid_row._replace(open=None, low=0.5)],
        [valid_row, valid_row._replace(ticker=ticker.lower())],
        [valid_row, make_row(ticker.lower(), day_offset, close - 0.41, ingest_day + 1)],
        [valid_row, make_row(ticker, day_offset, bad_price, ingest_day + 1)],
        [
            valid_row,
            make_row(ticker, day_offset + 0.625, close + 1.13, ingest_day + 1),
            make_row(ticker, day_offset, close, ingest_day + 2),
        ],
    ]
    return rng.choice(fault_cases) if rng.random() < 0.15 else [valid_row]


def _generate_raw_prices(rng: random.Random, closes: dict) -> list[LandingRow]:
    rows = [
        make_row("INVALID", day_offset, bad_price)
        for day_offset, bad_price in enumerate(_BAD_PRICES)
    ]
    for ticker, close_by_day in closes.items():
        for day_offset, close in close_by_day.items():
            if ticker in _REGULAR_TICKERS:
                rows += _generate_bar_versions(
                    rng, ticker, day_offset, close, day_offset + 0.9375
                )
            else:
                rows.append(make_row(ticker, day_offset, close))
    for day_offset, close in closes[POLLED_TICKER].items():
        num_polls = 1_500 if day_offset == _LAST_DAY else 5
        for poll in range(num_polls):
            rows.append(
                make_row(
                    POLLED_TICKER,
                    day_offset,
                    close + rng.randrange(3),
                    day_offset + poll / num_polls / 2,
                )
            )
    rng.shuffle(rows)
    return rows


def _generate_full_extract(rng: random.Random, closes: dict) -> list[LandingRow]:
    rows, ingest_day = [], _LAST_DAY + 1
    for ticker in [
        *_REGULAR_TICKERS,
        POLLED_TICKER,
        "TWIN1",
        "TWIN2",
        "TWIN3",
        "FLAT",
        "ONEDAY",
    ]:
        raw_ticker = "écu" if ticker == "ÉCU" else ticker
        for day_offset, close in closes[ticker].items():
            if day_offset > 200 and rng.random() > 0.005:
                alternate_close = rng.choice([*_BAD_PRICES, close, close - 0.5])
                rows += [
                    make_row(raw_ticker, day_offset, close, ingest_day),
                    make_row(raw_ticker, day_offset + 0.5, alternate_close, ingest_day),
                ]
    return rows


def _generate_nightly_extracts(rng: random.Random, closes: dict) -> list[LandingRow]:
    rows = []
    for extract_day in range(_LAST_DAY + 3, _LAST_DAY + 7):
        for ticker in [*_REGULAR_TICKERS, POLLED_TICKER, "HALTED", "NEW", "AAA"]:
            close_by_day = closes.get(ticker, {_LAST_DAY: 30.0})
            for day_offset in range(
                extract_day - rng.choice([3, 6, 6, 70]), extract_day + 1
            ):
                close = close_by_day.get(
                    day_offset, close_by_day[_LAST_DAY]
                ) + rng.choice([0, 0, 0, 0.01, 1.5])
                rows += (
                    _generate_bar_versions(rng, ticker, day_offset, close, extract_day)
                    if day_offset % 7 < 5
                    else []
                )
    return rows


def _random_timestamp(rng: random.Random):
    """Pick a timestamp from a small set so ties are common. Some fall exactly at midnight."""
    return utc_timestamp(
        rng.randrange(-40, _LAST_DAY + 40, 37) + rng.choice([0, 0.25, 0.9375])
    )


def _generate_security_record(rng: random.Random, ticker: str) -> tuple:
    return (
        ticker,
        rng.choice([None, ticker, 'Smith, "Sons" & Söhne']),
        rng.choice(_SECTORS),
    )


def _generate_corporate_action(
    rng: random.Random, action_id: int, tickers: list[str]
) -> tuple:
    action_type = rng.choice(
        ["split", "split", "dividend", "dividend", "Split", "merger", None]
    )
    ex_date = rng.choice([None, *map(day, range(-41, _LAST_DAY + 40, 12))])
    amount = rng.choice([*_BAD_PRICES, 0.1, 0.25, 0.5, 2.0, 3.0, 900.0])
    return (
        action_id,
        rng.choice(tickers),
        action_type,
        ex_date,
        amount,
        _random_timestamp(rng),
    )


def _generate_feed_response(
    rng: random.Random, response_id: int, tickers: list[str]
) -> tuple:
    num_bars = rng.randrange(1, 4)
    prices = [rng.choice([None, 12, 12.5, -1.0]) for _ in range(num_bars)]
    payload = dict.fromkeys(["open", "high", "low", "close"], prices) | {
        "dates": [day(day_offset).isoformat() for day_offset in range(num_bars)],
        "volume": [rng.choice([None, 0, 2**40])] * num_bars,
    }
    overrides = [
        {"note": {"dates": [1]}},
        {"close": None},
        {"low": prices[1:]},
        {"high": ["12.5"] * num_bars},
        {"open": [True] * num_bars},
        {"volume": [1.5] * num_bars},
        {"volume": [2**63] * num_bars},
        {"dates": ["2025-02-30"] * num_bars},
        {"dates": ["2025-2-3"] * num_bars},
        {"dates": [None] * num_bars},
        dict.fromkeys(payload, []),
    ]
    valid_json = json.dumps(payload)
    bodies = [json.dumps(payload | override) for override in overrides]
    bodies += [
        None,
        "",
        "<html></html>",
        "null",
        valid_json[:-1],
        f"[{valid_json}]",
        f"{valid_json} and more",
    ]
    body = bodies[response_id] if response_id < len(bodies) else valid_json
    status = (
        200 if response_id < len(bodies) else rng.choice([200, 200, 200, 503, None])
    )
    return response_id, rng.choice(tickers), _random_timestamp(rng), status, body


def _generate_run_request(rng: random.Random, request_id: int, closes: dict) -> tuple:
    known_tickers = rng.choices(list(closes), k=rng.randrange(1, 6))
    ticker_lists = [
        None,
        [],
        [*known_tickers, None],
        [*known_tickers, "abc", "NOPE", "NOPE"],
        *[known_tickers] * 5,
    ]
    n_days = rng.choice([None, -1, 0, 1, 2, 3, 10, 25, 25, 60, 2**31 - 1])
    return request_id, rng.choice(ticker_lists), n_days, _random_timestamp(rng)
