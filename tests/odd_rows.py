"""Synthetic malformed, skewed and edge-case rows that the jobs must handle."""

import random

from tests.support import make_fetch, make_record, make_request, update

FIRST_ID = 2**40

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "nan",
    " nan ",
    "NaN",
    "N/A",
    "NULL",
    'a,"b"\\',
    "x\r\ny",
    "\xa0É\t",
]
EDGE_CASE_NUMBERS = [
    "-0",
    "-1",
    " 1.4e1 ",
    "+27",
    ".5",
    "13.",
    "1e999",
    "Infinity",
    "1d",
    "1_0",
]
EDGE_CASE_VALUES = {
    "camis": [*EDGE_CASE_TEXTS, "130000001", " 100"],
    "dba": [
        *EDGE_CASE_TEXTS,
        "Straße 5",
        "STRASSE 5",
        "100%_SURE",
        "🍜",
        chr(0xFF21),
        "LONG " * 200,
    ],
    "boro": [*EDGE_CASE_TEXTS, "0"],
    "zipcode": EDGE_CASE_TEXTS,
    "cuisine_description": EDGE_CASE_TEXTS,
    "inspection_date": [
        *EDGE_CASE_TEXTS,
        "2023-02-30T00:00:00.000",
        "2023-02-03T24:00:00.000",
        "2023-02-03T23:59:60.000",
        "0000-01-01T00:00:00.000",
        "2023-02-03",
        "2023-02-03T00:00:00.000Z",
        "1900-01-01T00:00:00.000",
        "\xa02024-02-29T13:14:15.678\n",
    ],
    "action": [*EDGE_CASE_TEXTS, "Establishment closed.", "violations were cited"],
    "violation_code": [*EDGE_CASE_TEXTS, "04l"],
    "critical_flag": [
        *EDGE_CASE_TEXTS,
        "critical",
        " Critical",
        "Not Applicable\t",
        "Unknown",
    ],
    "score": [*EDGE_CASE_TEXTS, *EDGE_CASE_NUMBERS],
    "grade": [*EDGE_CASE_TEXTS, "a", " A", "G"],
}

_rng = random.Random(7)


def _sample_edge_case_values() -> dict:
    columns = _rng.sample(sorted(EDGE_CASE_VALUES), 3)
    return {column: _rng.choice(EDGE_CASE_VALUES[column]) for column in columns}


def _make_hot_key_record(row_id: int) -> dict:
    """Build a record with a fixed establishment and name, and a heavily skewed violation code."""
    score = _rng.randrange(50)
    return make_record(
        row_id,
        f"2023-{_rng.randrange(1, 4):02}-01",
        score=str(score),
        violation_code=_rng.choices(["04L", "10F"], [9, 1])[0],
        critical_flag="Critical" if _rng.randrange(40) < score else "Not Critical",
    )


_EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "{}",
    "[1]",
    "[null]",
    "[[]]",
    "[{}] and more",
    "[{}],[{}]",
    "[{'camis':'1'}]",
    '[{"camis":"1"}',
    ' [ {"score":12,"grade":null,"dba":{"a":[1]},"Camis":"x","ward":true}, {} ]\n',
]

ROWS = {
    "inspections": [
        *[
            make_record(
                FIRST_ID + n, **{"camis": f"9{n % 40}", **_sample_edge_case_values()}
            )
            for n in range(400)
        ],
        *[_make_hot_key_record(-n) for n in range(1, 2_400)],
    ],
    "inspection_updates": [
        *[
            update(
                FIRST_ID + n,
                FIRST_ID + n % 30,
                n % 3 or None,
                **_sample_edge_case_values(),
            )
            for n in range(90)
        ],
        *[update(FIRST_ID + 100, -5, 1, withdrawn=True)] * 2,
        update(FIRST_ID + 101, -6, None, camis="91"),
        update(FIRST_ID + 102, 2 * FIRST_ID, 1, withdrawn=True),
    ],
    "feed_pages": [
        *[
            make_fetch(FIRST_ID + n, FIRST_ID + n, 0, body)
            for n, body in enumerate(_EDGE_CASE_BODIES)
        ],
        *[
            make_fetch(-n, -1, 2 * n, [{"camis": str(n)}])
            for n in range(1_200)
            if n != 1_100
        ],
    ],
    "name_requests": [
        make_request(FIRST_ID + n, name)
        for n, name in enumerate(
            [*EDGE_CASE_VALUES["dba"], "alpha", " alpha", "%_", "aße", "long " * 99]
        )
    ],
    "boroughs": [{"boro_name": "North", "geometry": None}],
}
