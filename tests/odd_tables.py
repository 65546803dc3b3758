"""Small input tables covering data quality edge cases, with half of the rows on one station and many tied timestamps.

All data is synthetic, including the malformed payloads and files.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

from hazeline.functions.measures import FEED_NAMES, ROUTING_LIMITS
from hazeline.schemas import MEASURES
from tests.rows import at, write_input_file, observation

SKEWED_STATION_ID = 7

_STATIONS = [SKEWED_STATION_ID] * 10 + [1] * 5 + [2, 2, 0, -3, 2**40]
_EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -999.0,
    12.0,
    12.05,
    35.45,
    54.5,
    600.0,
    -3e10,
]
_EDGE_CASE_TIMES = [
    at(0),
    at(24 * 60) - timedelta(microseconds=1),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 3, 31),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
]
_MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    "<html>",
    '{"results": [',
    "{} {}",
    "{'results': []}",
]
_PARAMETER_NAMES = [
    *FEED_NAMES,
    "pm25",
    "pm25",
    "pm10",
    "rh",
    "pm003",
    "PM25",
    " pm10",
    "o3",
    "",
    None,
]


def write_edge_case_tables(data_dir: str) -> None:
    generator = _RandomRowGenerator(20)
    table_specs = {
        "location_payloads": (generator.location, 60),
        "latest_payloads": (generator.poll, 200),
        "raw_messages": (generator.message, 500),
        "processed_readings": (generator.reading, 900),
        "raw_readings": (generator.observation, 600),
        "history_files": (generator.export, 14),
        "predictions": (generator.prediction, 200),
        "training_log": (generator.training, 8),
        "model_runs": (generator.run, 200),
        "served_models": (generator.model, 40),
        "catalog_lineage": (generator.edge, 70),
    }
    for table, (make_row, count) in table_specs.items():
        rows = [make_row(number) for number in range(-5, count - 5)]
        write_input_file(
            data_dir, table, rows + (rows[::9] if table == "latest_payloads" else [])
        )
    write_input_file(
        data_dir,
        "raw_readings",
        [observation(1000 + i, 5 * 1440 + i * 720, "pm25", i) for i in range(3)],
    )
    thresholds = [
        ("pm25", 9.0, 20.0, None),
        ("rh", 70.0, 60.0, "%"),
        ("PM1", 0.0, 0.0, ""),
        ("value", 1.0, 2.0, "any"),
    ]
    columns = "parameter", "warning_level", "danger_level", "units"
    write_input_file(
        data_dir, "thresholds", [dict(zip(columns, row)) for row in thresholds]
    )


class _RandomRowGenerator(Random):
    def mostly(self, default: object, alternatives: list, odds: float = 0.1) -> object:
        return self.choice(alternatives) if self.random() < odds else default

    def station(self) -> dict:
        return {"station_id": self.choice(_STATIONS)}

    def time(self) -> datetime:
        timestamp = at(self.choice([0, 1, 2, 8]) * 24 * 60 + self.randrange(300) * 2)
        return self.mostly(
            self.mostly(timestamp, _EDGE_CASE_TIMES, 0.05), [at(100)], 0.2
        )

    def value(self, measure: str = "pm25", odds: float = 0.1) -> float | None:
        return self.mostly(
            round(self.uniform(0, 1.04) * ROUTING_LIMITS[measure], 2),
            _EDGE_CASE_VALUES,
            odds,
        )

    def answer(self, results: list) -> str | None:
        return self.mostly(
            json.dumps({"results": self.mostly(results, [[], None, "none"])}),
            _MALFORMED_JSON,
        )

    def location(self, number: int) -> dict:
        sensors = [
            {
                "id": self.mostly(sensor_id, [None, 1, "2", 2.5]),
                "parameter": self.mostly({"name": name}, [None, {}, "x"]),
            }
            for sensor_id, name in enumerate(
                [*FEED_NAMES, self.choice(_PARAMETER_NAMES)], 1
            )
        ]
        entries = [self.mostly(sensor, [None, 5, []], 0.05) for sensor in sensors]
        results = [
            {"sensors": self.mostly(entries, [[], None, {}])},
            self.choice([{"sensors": []}, 3]),
        ]
        return {
            "fetch_id": number,
            **self.station(),
            "fetched_at": self.time(),
            "body": self.answer(results),
        }

    def poll(self, number: int) -> dict:
        def make_entry(sensor_id: int) -> object:
            id_fields = self.mostly(
                {"sensorsId": sensor_id},
                [{"sensorsId": 0, "sensorId": sensor_id}, {"sensorId": 3}, {}],
            )
            value = self.mostly(
                round(self.uniform(0, 27), 2), [None, 0, "8.4", True], 0.05
            )
            return self.mostly({**id_fields, "value": value}, [None, 5, [1]], 0.03)

        results = [
            make_entry(sensor_id) for sensor_id in [*range(1, 7), self.randrange(1, 10)]
        ]
        return {
            "poll_id": number,
            **self.station(),
            "polled_at": self.time(),
            "body": self.answer(results),
        }

    def message(self, number: int) -> dict:
        time = self.time()
        iso_variants = [
            time.isoformat(),
            f"{time.isoformat()}Z",
            f"{(time + timedelta(minutes=90)).isoformat()}+01:30",
        ]
        fields = {
            "measured_at": self.mostly(
                self.choice(iso_variants),
                [None, 5, "2025-02-30T00:00:00", "2025-03-22"],
            )
        }
        for measure, limit in ROUTING_LIMITS.items():
            fields[measure] = self.mostly(
                self.value(measure, 0), [None, "8.4", "NaN", limit, -999], 0.04
            )
        payload = self.mostly(json.dumps(fields), _MALFORMED_JSON)
        return {
            "message_id": number,
            **self.station(),
            "appended_at": self.time(),
            "payload": payload,
        }

    def reading(self, number: int) -> dict:
        time = self.time()
        measures = {measure: self.value(measure, 0.02) for measure in MEASURES}
        stuck_values = (
            {"pm1": 1.0, "pm10": 2.0, "pm25": 3.0} if at(300) <= time < at(500) else {}
        )
        return {
            "id": number,
            **self.station(),
            "measured_at": time,
            **measures,
            **stuck_values,
        }

    def observation(self, number: int) -> dict:
        time = self.time()
        delay = timedelta(hours=self.mostly(0, [-1, 1, 24, 25, 72]))
        timestamps = {
            "measured_at": self.mostly(time, [None]),
            "loaded_at": time + delay,
        }
        return {
            "id": number,
            **self.station(),
            **timestamps,
            "parameter": self.choice(_PARAMETER_NAMES),
            "value": self.value("rh"),
        }

    def export(self, number: int) -> dict:
        header = self.sample(["datetimeUtc", "parameter", "value", "place"], 4)
        lines = [",".join(header)]
        for hour in range(number * 20, number * 20 + 24):
            for name in [*FEED_NAMES, "o3"]:
                cells = {
                    "datetimeUtc": self.mostly(
                        f"{at(hour * 60).isoformat()}Z", ["", "yesterday"], 0.002
                    ),
                    "parameter": self.mostly(name, [f'"{name}"']),
                    "value": self.mostly(
                        str(self.value(odds=0)), ["NA", "", "1e999", " 5"], 0.002
                    ),
                    "place": self.choice(["Quay", '"Quay, ""east"""', "Ștenøv"]),
                }
                lines += [
                    ",".join(cells[column] for column in header),
                    *self.mostly([], [[""], ["2025-03"]], 0.02),
                ]
        content = self.choice(["", "\ufeff"]) + self.choice(["\n", "\r\n"]).join(lines)
        invalid_contents = {
            -5: None,
            -4: "",
            -3: lines[0],
            -2: content.replace("value", "Value"),
        }
        return {
            "file_id": number,
            **self.station(),
            "file_name": "a.csv",
            "content": invalid_contents.get(number, content),
        }

    def prediction(self, number: int) -> dict:
        values = {
            f"{name}_{kind}": self.value()
            for name in ("pm25", "pm10")
            for kind in ("predicted", "actual")
        }
        timestamps = {
            "predicted_at": self.mostly(self.time(), [None]),
            "measured_at": self.time(),
        }
        return {
            "id": number,
            **self.station(),
            **timestamps,
            **values,
            "model_version": self.choice(["1", "2", "02", None]),
        }

    def training(self, number: int) -> dict:
        trained_at = self.mostly(self.choice([at(100), at(2000)]), [None], 0.3)
        return {
            "id": number,
            "station_id": self.choice([SKEWED_STATION_ID, 1, 0, 99]),
            "trained_at": trained_at,
        }

    def run(self, number: int) -> dict:
        return {
            "run_id": f"{self.choice('aZé')}{number}",
            "training_id": self.randrange(20),
            **self.station(),
            "model_name": self.mostly(
                "next_step", ["next_step_backfill", "pm25_horizon", "Next_step"], 0.3
            ),
            "algorithm": self.choice(["linear", "forest", "boosted", "Linear"]),
            "data_source": self.mostly("table", ["csv", "Table", None], 0.3),
            "started_at": self.time(),
            "rmse": self.mostly(float(self.randrange(12)), _EDGE_CASE_VALUES[:4], 0.2),
            "mae": self.value(),
        }

    def model(self, number: int) -> dict:
        def make_coefficients() -> list | None:
            valid = [self.uniform(-0.01, 0.01) for _ in range(37)]
            return self.mostly(
                valid,
                [None, valid[1:], [None, *valid[1:]], [*valid[1:], math.nan]],
                0.2,
            )

        id_fields = {"model_id": number, **self.station(), "model_version": number}
        coef_fields = {
            "pm25_coef": make_coefficients(),
            "pm10_coef": make_coefficients(),
        }
        return {
            **id_fields,
            "promoted_at": self.mostly(self.time(), [None]),
            **coef_fields,
        }

    def edge(self, number: int) -> dict:
        source_index = self.randrange(30)
        source = self.mostly(
            f"asset {source_index}", ["hub", "hub", "hub", "Hub", "hub ", ""], 0.4
        )
        target = f"asset {source_index + self.choice([1, 1, 1, 2, 0, -2])}"
        metadata = {
            "transform_note": self.choice(["copy", None]),
            "created_at": self.mostly(self.time(), [None]),
        }
        return {
            "id": number,
            "source_asset": source,
            "target_asset": target,
            **metadata,
        }
