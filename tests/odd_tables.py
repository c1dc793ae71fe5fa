"""Small edge-case tables with nulls, ties, duplicates, boundary values and one hot key each.

All names, amounts and malformed lines are synthetic test data.
"""

import csv
import datetime as dt
import io
import json
import random

from tests.support import (
    BASE_DATE,
    BASE_TIMESTAMP,
    make_transaction,
    make_feed_line,
    make_transfer,
)

_COUNTRIES = [
    "Japan",
    "Russia",
    "Cuba",
    "Iran ",
    "",
    "Sanctioned_Proxy_Beta",
    "UNSANCTIONED zone",
    "China",
    "T\u00fcrkiye",
    "Tu\u0308rkiye",
    'Quay "4",\r\nnorth\\',
    "\U0001f30d",
    "\uff5e",
    None,
]
_AMOUNTS = [
    0.0,
    -1_000.0,
    -150.0,
    850.0,
    999.0,
    8_000.0,
    9_800.0,
    9_999.0,
    9_999.5,
    10_000.0,
    None,
]
_PAYMENTS = [
    0.0,
    -100.0,
    0.1,
    4_999.9,
    5_000.0,
    8_500.0,
    9_990.0,
    9_999.99,
    10_000.0,
    None,
]
_NUMBER_TEXTS = [
    "12",
    " 7.5 ",
    "1E+3",
    "0",
    "-4",
    ".5",
    "",
    "n/a",
    "NaN",
    "12f",
    "1,2",
    "1e999",
    None,
]
_METHODS = ["Wire", "Letter_of_Credit", "Open_Account", "open_account", None]
_DATE_TEXTS = ["02/28/2023", "2023-02-30", "2023-03-04 23:59:59", "x"]
_JSON_VALUES = [*_NUMBER_TEXTS, 5, 2.5e7, True]
_YEARS = [2018, 2021, 2023, 2025]
_CODES = ["156", "152", "036", "999", None]
_PORTS = ["CHL", "CHN", "AUS", "JPN", "chl", "", None]


def generate_edge_case_tables(seed):
    """Return a mapping from each input table name to its list of generated rows."""
    rng = random.Random(seed)
    return {
        "ledger": _generate_ledger(rng),
        "ledger_feed": _generate_feed(rng),
        "transfers": _generate_transfers(rng),
        "shipments": _generate_shipments(rng),
        "trade_flows": _generate_trade_flows(rng),
        "flow_responses": _generate_responses(rng),
        "price_bars": _generate_price_bars(rng),
        "country_indicators": _generate_indicators(rng),
        "bills_of_lading": _generate_bills(rng),
        "countries": [
            {"iso3": "CHN", "country_name": "China", "numeric_code": "156"},
            {"iso3": "CHL", "country_name": "Chile", "numeric_code": "152"},
            {"iso3": "JPN", "country_name": "Japan", "numeric_code": "156"},
        ],
        "commodities": [
            {
                "commodity": "Copper",
                "hs_code": "7403",
                "ticker": "CU",
                "quote_factor": 2_000.0,
            },
            {
                "commodity": "Nickel",
                "hs_code": "7502",
                "ticker": "CU",
                "quote_factor": None,
            },
            {
                "commodity": "Flat",
                "hs_code": "7202",
                "ticker": None,
                "quote_factor": None,
            },
            {
                "commodity": "Pair",
                "hs_code": "7901",
                "ticker": "UNTRADED",
                "quote_factor": 1.0,
            },
            {"commodity": "", "hs_code": "0000", "ticker": "AL", "quote_factor": 0.0},
        ],
    }


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _generate_transaction(rng, index):
    spot = round(rng.uniform(7_000, 9_000), 2)
    amount = round(10 ** rng.uniform(2, 6), 2)
    return make_transaction(
        f"T{index:04d}",
        txn_date=_maybe_edge_case(
            rng, BASE_DATE + dt.timedelta(rng.randint(-20, 45)), None, BASE_DATE
        ),
        vendor_id=rng.choice(
            ["V00000006", f"V{rng.randint(1, 8)}", f"W{rng.randint(1, 90)}"]
        ),
        vendor_country=rng.choice(_COUNTRIES),
        commodity=_maybe_edge_case(
            rng, rng.choice(["Copper", "Nickel"]), "copper", "", None
        ),
        volume_mt=_maybe_edge_case(
            rng, round(rng.uniform(1, 90), 2), 0.0, -1.0, -0.5, -9.0, None
        ),
        market_spot_price=_maybe_edge_case(rng, spot, 0.0, 100.0, -spot, None),
        unit_price_usd=_maybe_edge_case(
            rng, round(spot * rng.uniform(0.8, 1.3), 2), 0.0, 108.0, None
        ),
        total_value_usd=rng.choice([amount, rng.choice(_AMOUNTS)]),
        payment_method=rng.choice(_METHODS),
        is_fraud_ground_truth=rng.choice([0, 0, 0, 1, 2, None]),
    )


def _generate_ledger(rng):
    rows = [_generate_transaction(rng, i) for i in range(400)]
    for row in rng.sample(rows, 25):
        row["vendor_id"] = rng.choice([None, ""])
    rows += [
        row | {"transaction_id": f"D{i}"} for i, row in enumerate(rng.sample(rows, 9))
    ]
    for i, name in enumerate(["Flat"] * 7 + ["Pair"] * 2 + ["Single"]):
        price = float(rng.randint(7_900, 8_300))
        volume = float(rng.randint(1, 50))
        rows.append(
            make_transaction(
                f"S{i}", commodity=name, unit_price_usd=price, volume_mt=volume
            )
        )
    rows += [
        make_transaction(f"I{i}", commodity="Identical", vendor_id="Same")
        for i in range(4)
    ]
    return [
        *rows,
        {"transaction_id": "nothing else"},
        {"transaction_id": "", "vendor_id": "Bare"},
    ]


def _generate_feed(rng):
    lines = [
        None,
        "",
        "   ",
        "transaction_id,txn_date",
        "junk",
        '"open,quote',
        'a,b"c,d',
    ]
    for _ in range(260):
        fields = list(
            _generate_transaction(rng, rng.choice([7, rng.randint(370, 430)])).values()
        )[:10]
        fields[1] = _maybe_edge_case(rng, fields[1], *_DATE_TEXTS)
        fields[7] = _maybe_edge_case(rng, fields[7], *_NUMBER_TEXTS)
        buffer = io.StringIO()
        quoting = _maybe_edge_case(rng, csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        csv_row = _maybe_edge_case(rng, fields, fields[:9], [*fields, ""])
        csv.writer(buffer, quoting=quoting).writerow(csv_row)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    lines += rng.sample(lines, 15)
    return [
        make_feed_line(line_id, line, rng.choice([0, 1, 35, 70]))
        for line_id, line in enumerate(lines)
    ]


def _generate_transfers(rng):
    rows = []
    for i in range(420):
        hours = rng.choice(
            [rng.randint(0, 70) * 24, rng.randint(0, 140) * 12, rng.uniform(0, 1_700)]
        )
        row = make_transfer(
            f"P{rng.randint(0, 9)}-{i}",
            _maybe_edge_case(rng, hours, 254.5, 720, 24 + 1 / 3_600e6),
            rng.choice([round(rng.uniform(1, 12_000), 2), rng.choice(_PAYMENTS)]),
            _maybe_edge_case(
                rng, rng.choice(["V00000006", f"V{rng.randint(1, 12)}"]), None, ""
            ),
            channel=rng.choice(["wire", "Wire", "", None]),
        )
        row["posted_at"] += dt.timedelta(hours=rng.choice([0, 0, 24, 25, 900]))
        rows.append(row | {"made_at": None} if rng.random() < 0.03 else row)
    return rows + rng.sample(rows, 30) + rows[:1] * 60


def _generate_shipments(rng):
    delay_days = [-1 / 24, 0, 34, 35, 60, 60.99, 61, 90, 91, 150, 151]
    return [
        {
            "shipment_id": shipment_id,
            "transaction_id": rng.choice(
                ["T0001", f"T{rng.randint(0, 450):04d}", None]
            ),
            "deal_at": _maybe_edge_case(rng, BASE_TIMESTAMP, None),
            "shipped_at": _maybe_edge_case(
                rng, BASE_TIMESTAMP + dt.timedelta(rng.choice(delay_days)), None
            ),
            "origin": rng.choice(["CHL", rng.choice(_PORTS)]),
            "destination": rng.choice(["CHN", rng.choice(_PORTS)]),
            "incoterm": rng.choice(["FOB", "cif", "CIF ", "Exw", "XYZ", "", None]),
            "cargo_value_usd": _maybe_edge_case(
                rng, 10 ** rng.uniform(3, 7), 0.0, -5.0, None
            ),
            "loss_usd": _maybe_edge_case(rng, 0.0, 50.0, 9_000.0, -1.0, None),
        }
        for shipment_id in range(250)
    ]


def _generate_bills(rng):
    def make_lot():
        return {
            "transaction_id": _maybe_edge_case(
                rng, f"T{rng.randint(0, 450):04d}", "T0001", "", None
            ),
            "hs_code": _maybe_edge_case(rng, "7403", "7502", None),
            "value_usd": rng.choice([*_AMOUNTS, 12_000.0]),
        }

    def make_cargo():
        lots = [
            _maybe_edge_case(rng, make_lot(), None) for _ in range(rng.randint(0, 9))
        ]
        return _maybe_edge_case(rng, lots, None)

    versions = {
        (rng.choice([1, rng.randint(2, 150)]), rng.randint(0, 90)) for _ in range(300)
    }
    rows = [
        {
            "bill_id": bill_id,
            "issued_at": BASE_TIMESTAMP + dt.timedelta(day),
            "cargo": make_cargo(),
        }
        for bill_id, day in sorted(versions)
    ]
    return rows + rng.sample(rows, 20)


def _generate_trade_flows(rng):
    versions = {
        (rng.choice([1, rng.randint(2, 150)]), rng.randint(0, 90)) for _ in range(400)
    }
    rows = [
        {
            "record_id": record_id,
            "fetched_at": BASE_TIMESTAMP + dt.timedelta(day),
            "ref_period": _maybe_edge_case(rng, "2023", "2022", " 2023", None),
            "reporter_code": rng.choice(_CODES),
            "reporter_desc": rng.choice(["China", "CHINA", "", None]),
            "partner_code": rng.choice(_CODES),
            "partner_desc": rng.choice(_COUNTRIES),
            "flow_code": _maybe_edge_case(rng, rng.choice("MX"), "RM", None),
            "cmd_code": _maybe_edge_case(rng, "7403", "7502", "0000", None),
            "primary_value": rng.choice(_NUMBER_TEXTS),
            "net_wgt": rng.choice(_NUMBER_TEXTS),
            "fob_value": rng.choice(_NUMBER_TEXTS),
        }
        for record_id, day in sorted(versions)
    ]
    return rows + rng.sample(rows, 20)


def _generate_responses(rng):
    def make_record():
        return {
            "period": rng.choice([2023, "2023", None]),
            "partnerDesc": rng.choice(_COUNTRIES),
            rng.choice(["primaryValue", "primaryvalue"]): rng.choice(_JSON_VALUES),
            "netWgt": rng.choice([0, 4.0, "8", [1], {"kg": 1}]),
        }

    valid = [
        json.dumps({"data": [make_record() for _ in range(rng.randint(0, 6))]})
        for _ in range(20)
    ]
    malformed = [
        None,
        "",
        "<html>",
        "null",
        "[]",
        '{"data": 3}',
        '{"data": [{}, 1]}',
        '{"data": [null]}',
    ]
    payloads = [
        *valid,
        valid[0],
        valid[1][:-1],
        valid[2] + "}",
        f"[{valid[3]}]",
        *malformed,
    ]
    return [
        {"response_id": response_id, "fetched_at": BASE_TIMESTAMP, "payload": payload}
        for response_id, payload in enumerate(payloads)
    ]


def _generate_price_bars(rng):
    days = [rng.randint(-900, 30) for _ in range(60)] + [
        rng.randint(-10, 30) for _ in range(40)
    ]
    downloads = {
        (rng.choice(["CU", "AL", "cu"]), day, rng.randint(0, 2)) for day in days * 2
    }
    rows = [
        {
            "ticker": ticker,
            "bar_date": BASE_DATE + dt.timedelta(day),
            "close_price": _maybe_edge_case(
                rng, round(rng.uniform(3.5, 4.5), 3), 0.0, -1.0, None
            ),
            "fetched_at": BASE_TIMESTAMP + dt.timedelta(fetch_day),
        }
        for ticker, day, fetch_day in sorted(downloads | {("ONCE", 0, 0)})
    ]
    return rows + rng.sample(rows, 10)


def _generate_indicators(rng):
    codes = ["CC.EST", "RL.EST", "NE.TRD.GNFS.ZS", "PV.EST", "UNUSED"]
    releases = {
        (rng.choice(["CHN", "JPN", "EUU"]), rng.choice(codes), rng.choice(_YEARS), day)
        for day in [0, 1, 2] * 20
    }
    rows = [
        {
            "iso3": iso3,
            "indicator_code": code,
            "obs_year": year,
            "obs_value": rng.choice([round(rng.uniform(-2, 2), 2)] * 2 + [None]),
            "released_on": BASE_DATE + dt.timedelta(day),
        }
        for iso3, code, year, day in sorted(releases)
    ]
    return rows + rng.sample(rows, 5)
