"""Synthetic edge-case test data: ties, duplicates, boundary timestamps and malformed values."""

import json
from random import Random

import pyarrow.parquet as pq

from shoptrail.schemas import INPUT_SCHEMAS
from tests.builders import action, record

SECONDS_PER_DAY = 86400
USER_IDS = [900_001, 900_002, 900_003, 900_004, 2**40]
GAP_SECONDS = [
    0,
    0,
    0,
    1,
    1,
    2,
    59,
    60,
    61,
    1799,
    1800,
    1801,
    3599,
    3600,
    3601,
    SECONDS_PER_DAY,
]
KEYWORDS = [
    "velko",
    "Velko",
    " velko  rin ",
    "a,b",
    "   ",
    "",
    "岚纹",
    "é",
    "é",
    "￮",
    "😀",
    " x",
]
ID_TOKENS = [
    "1",
    "2",
    "3",
    "12",
    " 007 ",
    "",
    "x",
    "-4",
    "1" * 19,
    "٣",
    "5\n",
    "9" * 18,
]
STATUSES = [
    '{"product_status": 0}',
    '{"product_status": "0"}',
    '{"product_status": 0.0}',
    '{"product_status": "null"}',
    '{"product_status": 0} and more',
    '{"product_status": 0, "cut": ',
    "{'product_status': 0}",
    '[{"product_status": 0}]',
    '{"product_status": false}',
]
MALFORMED_ACTIONS = [
    action(None),
    action(""),
    *(
        action(date=date)
        for date in (None, "", "2019-02-29", "2019-12-10\n", "2019-12-1 ", "0000-01-01")
    ),
    *(
        action(action_time=time)
        for time in (
            None,
            "2019-12-10 24:00:00",
            "2019-12-10 10:00:60",
            "2019-12-10 10:00:00\n",
            "2019-12-10 1:2:03",
        )
    ),
]
MALFORMED_LOG_LINES = [
    None,
    "",
    " ",
    "1 p c 1",
    "1 p c 1 1 ",
    "x p c 1 1",
    "1  c 1 1",
    "1 p c -1 1",
    "1 p c 1 1\r",
]
MALFORMED_LOG_LINES += ["1 p c 1 1\n", "9" * 18 + " p c 1 1", "1 p c 1 " + "9" * 19]


def _generate_edge_case_actions(rng: Random) -> list[dict]:
    def generate_id_list() -> str | None:
        return (
            ",".join(rng.choices(ID_TOKENS, k=rng.randint(1, 4)))
            if rng.random() < 0.3
            else None
        )

    rows = []
    for session_index in range(60):
        second = rng.choice(
            [
                -9 * SECONDS_PER_DAY,
                -1,
                0,
                14 * 3600 - 2,
                SECONDS_PER_DAY + 14 * 3600 - 2,
                15 * SECONDS_PER_DAY,
                20 * SECONDS_PER_DAY,
            ]
        )
        for _ in range(rng.choice([1, 2, 5, 20, 70])):
            second += rng.choice(GAP_SECONDS[:8] if session_index % 3 else GAP_SECONDS)
            row = action(
                f"odd-{session_index}",
                second,
                rng.randint(1, 7 if session_index % 2 else 3),
                user_id=rng.choice(
                    [
                        None,
                        -1,
                        USER_IDS[session_index % 5],
                        USER_IDS[session_index % 5],
                        USER_IDS[-1],
                    ]
                ),
                search_keyword=rng.choice(KEYWORDS) if rng.random() < 0.4 else None,
                click_category_id=rng.choice([None, -1, -7, 1, 2, 12]),
                click_product_id=rng.choice(
                    [None, -1, 1, 2, *range(800_000, 800_000 + len(STATUSES) + 1)]
                ),
                order_category_ids=generate_id_list(),
                order_product_ids=generate_id_list(),
                pay_category_ids=generate_id_list(),
                pay_product_ids=generate_id_list(),
                city_id=rng.choice([None, -1, 2, 10, 45, 999]),
            )
            if rng.random() < 0.05:
                row["date"] = action(
                    second=second + rng.choice([-SECONDS_PER_DAY, 3 * SECONDS_PER_DAY])
                )["date"]
            rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    return (
        rows
        + [action("copies", 7, 2, click_category_id=1)] * 40
        + MALFORMED_ACTIONS * 2
    )


def _generate_edge_case_records(rng: Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        arrival = rng.choice(
            [-3600, -1800, 0, 14 * 3600 - 20, 38 * 3600 - 20, 50 * 3600 - 20]
        )
        arrival += rng.randint(0, 40) + rng.choice([0, 0, 0.001, 0.999])
        delay = rng.choice(
            [0] * 12
            + [
                -1,
                5,
                60,
                3540,
                3600,
                SECONDS_PER_DAY,
                2 * SECONDS_PER_DAY,
                -SECONDS_PER_DAY,
            ]
        )
        user_id = rng.choice(USER_IDS + USER_IDS[:1] * 3)
        ad_id = rng.choice([1, 1, 1, 1, 1, 2, 3, 4, 5])
        rows.append(
            record(
                arrival,
                user_id,
                ad_id,
                event=arrival - delay,
                place=rng.choice(["7 a", "07 a", "7 A\tb"]),
            )
        )
    return rows + [{**record(), "log_line": line} for line in MALFORMED_LOG_LINES]


def build_edge_case_tables(data_dir: str) -> dict[str, list[dict]]:
    """Return the input tables in ``data_dir`` with the edge-case rows mixed in."""
    rng = Random(7)
    date_range = {"startDate": "0001-01-01", "endDate": "9999-12-31"}
    requests = [
        json.dumps(
            {
                **date_range,
                "keywords": "a,b,Velko,😀,it's",
                "targetPageFlow": "002,2,2,1",
            }
        ),
        json.dumps(
            {**date_range, "professionals": "clerk,", "categoryIds": "012," + "9" * 18}
        ),
        json.dumps({**date_range, "startAge": 40, "endAge": 30}),
        json.dumps({**date_range, "startAge": 20.0}),
        json.dumps({**date_range, "categoryIds": "1,,2"}),
        json.dumps([date_range]),
        json.dumps(date_range) + "}",
    ]
    edge_case_rows = {
        "user_visit_action": _generate_edge_case_actions(rng),
        "ad_click_log": _generate_edge_case_records(rng),
        "user_info": [
            {
                "user_id": user_id,
                "age": age,
                "professional": profession,
                "city": "Velmora",
                "sex": "female",
            }
            for user_id, age, profession in zip(
                USER_IDS, [20, 50, None, 51], ["clerk", "", None, "nurse"]
            )
        ],
        "product_info": [
            {"product_id": 800_000 + n, "extend_info": status}
            for n, status in enumerate(STATUSES)
        ],
        "prior_blacklist": [{"userid": USER_IDS[3]}] * 2,
        "prior_user_click_count": [
            {"date": "20191210", "userid": USER_IDS[1], "adid": 2, "clickcount": 95},
            {"date": "20191210", "userid": USER_IDS[2], "adid": 77, "clickcount": 500},
        ],
        "analysis_task": [
            {"taskid": "a/b=" * n, "task_params": params}
            for n, params in enumerate(requests)
        ],
    }
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }
    for name, rows in edge_case_rows.items():
        tables[name] += rows
        rng.shuffle(tables[name])
    return tables
