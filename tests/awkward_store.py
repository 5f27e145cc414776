"""Generate a small randomized store of edge-case rows.

All data is synthetic, including the deliberately corrupted files and logs.
"""

import math
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from itertools import count, product
from pathlib import Path

from feedgauge.deliveries.selection import (
    MASTER_LAYOUT,
    MASTER_PREFIX,
    QUOTE_LAYOUT,
    QUOTE_PREFIX,
)
from feedgauge.functions.dates import Period
from feedgauge.schemas import ASSET_CLASSES, CONTINENTS, INSTRUMENT_TYPES, PRICE_FIELDS
from tests.builders import make_quote, write_store

IDS = [*range(-2, 38), 2**62]
NAMES = [
    "A/B",
    "A:B",
    "",
    " ",
    "_ _",
    "NA",
    'say "hi", \0',
    "a\r\nb",
    "é\u0301\x85",
    "株式𝔸",
    None,
]

# Data type -> (valid strings, nearly valid strings).
TEXTS = {
    "int": (
        ["2", "3", "7", "+7", "007", "-1", "12"],
        ["2.5", " 2", "9" * 19, "٢", "1e3", "2\x85"],
    ),
    "float": (
        ["5", "5.", "-.5", "5e-05", "-0", "0", "1e999"],
        ["1,5", ".", "inf", "5d", "0x1p3"],
    ),
    "bool": (["true", "FALSE", "True"], ["1", "yes", "t", "falſe"]),
    "date": (
        ["2024-06-10", "2024-06-03", "2023-12-29"],
        ["2024-02-30", "2024-6-3", "0000-01-01"],
    ),
    "timestamp": (
        ["2024-03-10 02:30:00", "2024-05-01 00:00:00", "2024-05-02 23:59:59"],
        [
            "2024-05-01 24:00:00",
            "2024-05-01 10:00:60",
            "2024-05-01",
            "2024-05-01T10:00:00",
        ],
    ),
    "text": (
        ["x", " padded ", 'a "b" c', "a,b;c\td", "\\", "\u2028é"],
        ["y" * 20000 + '"'],
    ),
}
LOG_MESSAGES = [
    "__main__ -INFO - stage start: a",
    "__main__ -INFO - stage end: a",
    "__main__ -INFO - stage start: b \x85",
    "__main__ -INFO - stage end: b \x85",
    "__main__ -INFO - stage start: ",
    "other -INFO - stage end: a",
    "db -ERROR - attempt 12 of 3",
    "db -ERROR - attempt 1 of 345",
    "-a- -INFO - ",
    "dépôt -WARNING -  - ERREUR 𝔸 - x ",
    "two words -INFO - no record",
    "db -info - no record",
]


def write_edge_case_store(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    delivery_files, delivery_lines = _generate_deliveries(rng)
    log_files, log_lines = _generate_logs(rng)
    return write_store(
        folder,
        quotes=_generate_quotes(rng),
        instruments=_instruments(rng),
        exchanges=[
            *((code, code % 4, f"Place {code % 9}") for code in range(-1, 12)),
            *(
                (rng.choice([0, 1, 2, None]), rng.choice([1, 2, 9, None]), name)
                for name in NAMES
            ),
            (12, 9, "Nowhere"),
            (13, 1, None),
            (14, 2, "Très long % " * 40),
        ],
        countries=[
            (0, "France"),
            (0, "France"),
            (1, "Japan"),
            (1, "Peru, Rep."),
            (2, "Canada"),
        ]
        + [(3, "France"), (3, None), (None, "Kenya")],
        report_regions=[("eu", "France"), ("as", "Japan"), ("af", "Kenya")],
        delivery_files=delivery_files,
        delivery_lines=delivery_lines,
        log_files=log_files,
        run_logs=log_lines,
        db_tables=[
            ("quotes_v999x",),
            ("quotes_v0012",),
            ("Exchanges_v7",),
            ("countries_v",),
        ],
        job_schedules=_generate_schedules(rng),
        scheduled_logs=_generate_scheduled_logs(rng),
    )


def _generate_quotes(rng: random.Random) -> list[dict]:
    full_period = Period(date(2023, 5, 15), date(2024, 6, 11))
    # Exchanges 8 to 11 are active in successive periods; 0 to 2 share most of their missing days.
    active_ranges = {8: (0, 90), 9: (95, 180), 10: (190, 290), 11: (300, 400)}
    holidays = set(rng.sample(full_period.days(), 25))
    rows = []
    for exchange in range(-1, 16):
        trading_days = full_period.days()[
            slice(*active_ranges.get(exchange, (0, None)))
        ]
        gap_days = set(rng.sample(trading_days, 6)) | (
            holidays if 0 <= exchange <= 2 else set()
        )
        trading_days = [
            day
            for day in trading_days
            if day not in gap_days and day != date(2024, 1, 1)
        ]
        for instrument in IDS[:4] if exchange in active_ranges else rng.sample(IDS, 5):
            rows += _generate_listing_quotes(rng, exchange, instrument, trading_days)
    corrupted_rows = [
        {**rng.choice(rows), column: value}
        for column, values in {
            "date_cotation": [
                None,
                date(1970, 1, 1),
                date(1969, 12, 30),
                date(2024, 6, 12),
            ],
            "identifiant": [None],
            "place": [None],
            "date_loading": [None, date(2024, 6, 28)],
            "asset_class": [*ASSET_CLASSES, "bonds"],
            "continent": [*CONTINENTS, "moon"],
            "shard_year": [2022, 2023, 2024],
            "cours_cloture_trade": [None, math.nan, -0.0, 9.0],
        }.items()
        for value in values * 40
    ]
    rows += corrupted_rows + [make_quote("2024-05-28", 3, 3)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_listing_quotes(
    rng: random.Random, exchange: int, instrument: int, days: list[date]
) -> Iterator[dict]:
    asset_class = ASSET_CLASSES[instrument % 3] if rng.random() < 0.8 else "actions"
    quote_probability = rng.choice([1, 1, 0.9, 0.3, 0.02])
    for day in days[: rng.choice([None, None, None, 200])]:
        if rng.random() < quote_probability:
            prices = {"cours_cloture_trade": rng.choice([1.0] * 4 + [2.0])}
            if rng.random() < 0.25:
                fields = rng.sample(PRICE_FIELDS, rng.randrange(6))
                prices = {
                    name: rng.choice([1.0, 2.0, 0.0, -1.0, math.nan]) for name in fields
                }
            load_date = day + timedelta(rng.choice([0, 0, 0, 1, 1, 2, 15, 16, -3]))
            yield make_quote(day, instrument, exchange, asset_class, load_date, prices)


def _instruments(rng: random.Random) -> list[tuple]:
    def make_row(code: int | None, type_code: int | None) -> tuple:
        updated_at = rng.choice(
            [None, datetime(2024, 5, 1), datetime(2024, 3, 10, 2, 30, 0, 5)]
        )
        nominal = rng.choice([None, 5e-05, math.nan, math.inf])
        return (
            code,
            type_code,
            rng.choice(NAMES),
            nominal,
            rng.choice([None, True, False]),
            updated_at,
        )

    base_rows = [
        make_row(code, INSTRUMENT_TYPES[ASSET_CLASSES[code % 3]]) for code in IDS[:-6]
    ]
    extra_rows = [
        make_row(rng.choice(IDS[:-3]), rng.choice([2, 7, -1000, None]))
        for _ in range(25)
    ]
    return base_rows + extra_rows + base_rows[:3] + [make_row(None, 2), (None,)]


def _generate_deliveries(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    files = []
    lines = [(-5, 2, "a line of an unlisted file")]
    file_ids = count(1)
    suffixes = ["2024-05-06", "2024-05-13", "x2024-05-20", "2024-04-31", "latest"]
    layouts = {MASTER_PREFIX: MASTER_LAYOUT, QUOTE_PREFIX: QUOTE_LAYOUT}
    for supplier, prefix, suffix in product(["in/a b", "in/b+[1]"], layouts, suffixes):
        folder_ctime = datetime(2024, 6, rng.randint(1, 3))
        names = [
            "d_2024-05-06-10-00-00.csv",
            "2024-01-01-00-00-00 é%20_2024-05-06-25-00-00.csv",
        ]
        for name in [
            *names,
            rng.choice(["notes.csv", "d_2024-05-06-11-00-00.csv.tmp"]),
        ]:
            file_id, sep = next(file_ids), rng.choice(
                ",,,;;\t\t|" if name != names[0] else ",;\t"
            )
            path_parts = (
                supplier,
                prefix + suffix,
                rng.choice(["csv"] * 9 + ["tmp"]),
                name,
            )
            header, columns = _header(rng, layouts[prefix], sep)
            file_ctime = datetime(2024, 6, rng.randint(1, 2))
            files.append((file_id, *path_parts, folder_ctime, file_ctime, sep, header))
            line_numbers = rng.sample(range(-5, 20000), rng.choice([0, 30, 30, 30]))
            lines += [
                (file_id, n, _generate_delivery_line(rng, columns, sep))
                for n in line_numbers
            ]
    return files, lines


def _header(
    rng: random.Random, layout: dict, sep: str
) -> tuple[str | None, list[tuple]]:
    columns = list(layout.items())
    columns = rng.choice(
        [columns] * 9 + [columns[1:], columns[::-1], columns + columns[:1]]
    )
    header = sep.join(rng.choice([name, f'"{name}"']) for name, _ in columns)
    return rng.choice([header] * 20 + [None, "", '"' + header, header.upper()]), columns


def _generate_delivery_line(rng: random.Random, columns: list[tuple], sep: str) -> str:
    def generate_field(name: str, data_type: str) -> str:
        valid, invalid = TEXTS[data_type]
        valid = {"asset_class": ASSET_CLASSES, "continent": CONTINENTS}.get(name, valid)
        (options,) = rng.choices(
            [valid, invalid, ["", "NA", "-nan", "#N/A N/A"]], [30, 1, 2]
        )
        text = rng.choice(options)
        return (
            '"' + text.replace('"', '""') + '"'
            if sep in text or rng.random() < 0.1
            else text
        )

    line = sep.join(generate_field(*column) for column in columns)
    return rng.choice(
        [line] * 25 + ["", line + sep, line[:9], '"' + line, '"a"b' + line]
    )


def _generate_logs(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    logs = []
    lines = [(-7, 1, "ERROR: a line of an unlisted log")]
    start_times = ["20240310-023000", "20240311-010000", "20240401-010000"]
    for log_id in range(80):
        start_time = rng.choice(start_times * 4 + ["20240231-010000"])
        job = rng.choice(
            ["É-jobs__a.log"] * 3 + ["s-jobs__x___b.log", "__.log", "s-jobs.txt"]
        )
        logs.append((log_id, rng.choice(["logs/x/", ""]) + f"{start_time}-{job}"))
        n_lines = 1500 if log_id == 0 else rng.choice([0, 3, 30, 30])
        line_numbers = rng.sample(range(-9000, rng.choice([-7000, 60000])), n_lines)
        lines += [(log_id, n, _generate_log_line(rng)) for n in line_numbers]
    return logs, lines


def _generate_log_line(rng: random.Random) -> str:
    valid_time = f"20240310 {rng.randrange(5):02}:{rng.randrange(60):02}:07"
    time = rng.choice(
        [valid_time] * 12
        + ["20240230 01:00:00", "20240310 24:00:00", "20240310 01:00:60"]
    )
    record = f"{time} - {rng.choice(LOG_MESSAGES)}"
    error = f"{time} - db -ERROR - x ERROR: no. {rng.randrange(9)} ERROR: again "
    return rng.choices(
        [record, error, "", "  traceback", "ERROR", time], [20, 1, 2, 6, 1, 1]
    )[0]


def _generate_schedules(rng: random.Random) -> list[tuple]:
    column_choices = (
        ["a", "a-jobs__x", "É "],
        ["b", "x-jobs__b", "never"],
        [None, "", "Mon Tue", "Sun,Sat", "lun mon"],
        [None, None, 10, 31],
        *[[None, date(2024, 3, 8), date(2024, 3, 12), date(2025, 1, 1)]] * 2,
        [0, 150, 1439, 1500, -5],
        [0, 1, 90, 3000, -1],
    )
    return [
        (schedule_id, *map(rng.choice, column_choices)) for schedule_id in range(150)
    ]


def _generate_scheduled_logs(rng: random.Random) -> list[tuple]:
    def generate_path() -> str:
        day = rng.choice(["20240309", "20240310", "20240311", "20230101", "20240230"])
        time = rng.choice(["000000", "023000", "023101", "235900", "010000", "240000"])
        job = rng.choice(["a-jobs__b", "a-jobs__x-jobs__b", "É -jobs__b", "A-jobs__b"])
        return f"{rng.choice(['logs/x/', ''])}{day}-{time}-{job}{rng.choice(['.log', '.log.1'])}"

    return [(log_id, generate_path()) for log_id in range(150)]
