"""Builders for small lab test datasets. All names and values are synthetic."""

import math
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from voltloom.functions.ticks import SECOND
from voltloom.plans.lab import DEFAULT_AS_OF
from voltloom.sources.schemas import SCHEMAS

# Time offsets in the test datasets are relative to this Unix timestamp.
BASE_EPOCH_SECONDS = 1_500_000_000


def tick_at(seconds: float) -> int:
    return BASE_EPOCH_SECONDS * SECOND + round(seconds * SECOND)


class LabBuilder:
    """Accumulates rows for the lab tables as tuples and writes them to Parquet."""

    def __init__(self) -> None:
        self.rows: dict[str, list[tuple]] = {table: [] for table in SCHEMAS}
        self._sent = 0

    def test(
        self,
        test_id: int,
        name: str,
        channels=(0,),
        start: int | None = BASE_EPOCH_SECONDS,
    ) -> None:
        self.rows["tests"].append((test_id, name, start))
        self.rows["test_channels"] += [(test_id, channel) for channel in channels]

    def window(
        self, start, stop, databases, test_id=7, channel=0, rated=2.0, remarks=None
    ) -> None:
        """Add a run window. `stop=None` means the run is still in progress."""
        bounds = (
            BASE_EPOCH_SECONDS + start,
            0 if stop is None else BASE_EPOCH_SECONDS + stop,
        )
        metadata = ("plain.sch", None, rated, remarks)
        self.rows["run_windows"].append(
            (test_id, channel, *bounds, databases, *metadata)
        )

    def event(self, db, seconds, step, cycle, test_id=7, channel=0) -> None:
        self.rows["step_events"].append(
            (db, test_id, channel, tick_at(seconds), step, cycle)
        )

    def read(self, db, seconds, values: dict[int, float | None], channel=0) -> None:
        for signal_code, value in values.items():
            self.send("readings", db, channel, tick_at(seconds), signal_code, value)

    def warm(self, db, seconds, celsius, sensor=0) -> None:
        self.send("aux_readings", db, sensor, tick_at(seconds), 1, celsius)

    def send(self, table: str, *fields) -> None:
        self._sent += 1
        self.rows[table].append((*fields, self._sent))

    def drop(self, table: str, **filters) -> None:
        """Delete rows matching all `column=value` filters, or every row if none are given."""
        values_by_index = {
            SCHEMAS[table].names.index(name): value for name, value in filters.items()
        }
        self.rows[table] = [
            row
            for row in self.rows[table]
            if any(row[index] != value for index, value in values_by_index.items())
        ]

    def arrow(self, table: str) -> pa.Table:
        schema = to_arrow_schema(SCHEMAS[table])
        return pa.Table.from_pylist(
            [dict(zip(schema.names, r)) for r in self.rows[table]], schema
        )

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(exist_ok=True)
        for table in SCHEMAS:
            pq.write_table(self.arrow(table), output_dir / f"{table}.parquet")
        return str(output_dir)


def build_demo_lab() -> LabBuilder:
    """Build a dataset small enough to verify by hand: test 7 on channel 0, across two databases."""
    lab = LabBuilder()
    lab.test(7, "demo")
    lab.window(0, 100, "a,b,")
    lab.read("a", 0, {22: 9})
    lab.read("a", 5, {21: 3})
    lab.event("a", 10, step=1, cycle=1)
    lab.read("a", 10, {22: 1})
    lab.read("a", 20, {21: 3.5})
    lab.read("a", 20, {21: 9.9, 23: 0.5})
    lab.warm("a", 25, 30)
    lab.event("a", 30, step=2, cycle=1)
    lab.read("a", 40, {22: -2, 21: 3.25})
    lab.read("a", 42, {99: 7})
    lab.event("a", 45, step=1, cycle=1)
    lab.read("a", 50, {21: 2.5, 24: 0.25})
    lab.warm("a", 50, 32)
    lab.read("b", 60, {22: 0, 21: 2.75})
    lab.event("b", 70, step=1, cycle=2)
    lab.read("b", 80, {22: 2, 21: 3.75, 23: 0.75})
    lab.read("b", 100, {22: 9})
    return lab


def build_cycling_lab(
    cycles: int,
    r0: Callable[[int], float],
    efficiency: Callable[[int], float] = lambda cycle: 1.0,
    warming: Callable[[int], float] = lambda cycle: 3.0,
    tau: float = 100,
) -> LabBuilder:
    """Simulate one ideal cell as a first-order RC equivalent circuit.

    The 3.7 V source is in series with R0 and an RC pair (R1 = 15 milliohms, `tau` in seconds).
    """
    lab = LabBuilder()
    step_start = 1
    initial_r1_current = 0.0
    lab.test(7, "ideal")
    lab.window(0, None, "a,")
    for cycle in range(1, cycles + 1):
        for step, current in enumerate([1.0, 0.0, -1.0, 0.0], start=1):
            lab.event("a", step_start, step, cycle)
            lab.warm("a", step_start + 300, 25 + warming(cycle) * abs(current))
            for t in [0.01, *range(60, 600, 60), 599.99]:
                r1_current = current + (initial_r1_current - current) * math.exp(
                    -t / tau
                )
                values = {
                    22: current,
                    21: 3.7 + r0(cycle) * current + 0.015 * r1_current,
                }
                discharge_ah = efficiency(cycle) * t / 3600
                counters = {
                    1.0: {23: t / 3600},
                    -1.0: {24: discharge_ah, 26: 3.7 * discharge_ah},
                }
                lab.read(
                    "a", step_start + t, values | counters.get(current, {30: r0(cycle)})
                )
            step_start = step_start + 600
            initial_r1_current = r1_current
    return lab


_TEST_NAMES = [
    "a",
    "A",
    "a ",
    "007",
    'x/y=1%,"z"#',
    "kälte 試験",
    "a_CH1",
    "skip",
    "_x*[y]",
    "試" * 90,
]
_DATABASES = ["c1_a", "c1_b", "c2 ä/1"]
_DATABASE_LISTS = [
    "c1_a,",
    "c1_a,c1_b,",
    "c1_b,c1_a,",
    "c1_a,,gone,c1_a,",
    "c2 ä/1,c1_b",
    "c1_a",
    "",
    None,
]
_COMMENTS = [
    None,
    "",
    "null",
    ' a,"b" \\',
    "one\ntwo",
    "one\r\ntwo\r",
    "\r",
    "#",
    '""',
    "\\",
    "\t",
]
_CHANNELS = [0, 9, 49]
_SIGNAL_VALUES = {
    21: [2.0, 2.35, 3.0, 3.05, 3.3125, 3.7, 4.2, 4.25, 4.5],
    22: [-2.0, -1.0, -1.0, -0.5, -0.0, 0.0, 0.0, 1.0, 1.5],
    23: [0.0, 0.4, 0.8, 1.0],
    24: [step / 16 for step in range(17)],
    25: [0.0, 3.0],
    26: [0.0, 2.5],
    30: [0.0, 0.015625, 0.03125],
    99: [1.0],
}
_TEMPERATURES_CELSIUS = [
    -199.9,
    -50.0,
    20.0,
    20.0,
    20.0,
    30.0,
    50.0,
    55.0,
    200.0,
    250.0,
]


def build_random_lab(seed: int) -> LabBuilder:
    """Build a random dataset with low-cardinality values to force ties, gaps and overlaps."""
    lab, rng = LabBuilder(), random.Random(seed)
    choice = rng.choice

    def random_epoch_seconds() -> int:
        return DEFAULT_AS_OF + 1800 * rng.randint(-50, 2)

    def random_tick() -> int:
        jitter = choice([0, 0, 0, 0, 1, -1, 2 * SECOND])
        return (
            choice([0, -5])
            if rng.random() < 0.01
            else random_epoch_seconds() * SECOND + jitter
        )

    def inject_missing(value: float) -> float | None:
        return choice([None, math.nan]) if rng.random() < 0.1 else value

    for test_id in range(1, 17):
        start = choice(
            [None, BASE_EPOCH_SECONDS, BASE_EPOCH_SECONDS, BASE_EPOCH_SECONDS + 1]
        )
        lab.test(
            test_id,
            _TEST_NAMES[test_id % len(_TEST_NAMES)],
            rng.choices(_CHANNELS, k=3),
            start,
        )
    lab.test(17, "no channels", channels=())
    lab.test(20, "three replicates", _CHANNELS)
    for channel in _CHANNELS:
        lab.window(0, None, "c1_a,", test_id=20, channel=channel)
    lab.rows["test_channels"].append((99, 0))
    lab.rows["excluded_tests"] += [("skip",), ("skip",), ("A_CH1",)]
    for _ in range(70):
        start, stop = sorted(
            [random_epoch_seconds(), random_epoch_seconds()], reverse=rng.random() < 0.1
        )
        bounds = (choice([start] * 9 + [0]), choice([stop, stop, stop, 0]))
        rated = inject_missing(choice([0.0, 1.0, 2.0]))
        metadata = (
            choice(["s", "S", None]),
            choice(["", "b"]),
            rated,
            choice(_COMMENTS),
        )
        unit_key = (rng.randint(1, 18), choice(_CHANNELS))
        lab.rows["run_windows"].append(
            (
                *unit_key,
                *bounds,
                choice(_DATABASE_LISTS[:5] * 2 + _DATABASE_LISTS),
                *metadata,
            )
        )
    for _ in range(300):
        tick = random_tick()
        cycle = choice([1, 2] + [tick // (2 * 3600 * SECOND) % 12 + 1] * 10)
        key = (choice(_DATABASES), rng.randint(1, 9), choice(_CHANNELS))
        lab.rows["step_events"].append((*key, tick, rng.randint(1, 3), cycle))
    lab.drop("step_events", db="c1_b", channel_id=49)
    for _ in range(4000):
        signal_code = choice([21, 21, 22, 22, 24, *_SIGNAL_VALUES])
        key = (choice(_DATABASES[:2] * 8 + _DATABASES), choice(_CHANNELS))
        lab.send(
            "readings",
            *key,
            random_tick(),
            signal_code,
            inject_missing(choice(_SIGNAL_VALUES[signal_code])),
        )
    for _ in range(2000):
        key = (choice(_DATABASES), choice([*_CHANNELS, 50, 51, 52, 59, 60]))
        lab.send(
            "aux_readings",
            *key,
            random_tick(),
            choice([0, 1, 1, 1, 1, 22]),
            inject_missing(choice(_TEMPERATURES_CELSIUS)),
        )
    _add_fading_cell(lab)
    for _ in range(25):
        name = f"{choice([*_TEST_NAMES, 'deleted'])}_CH{choice(_CHANNELS) + 1}"
        tick = choice(
            [-1, 0, random_epoch_seconds() * SECOND, (DEFAULT_AS_OF + 3600) * SECOND]
        )
        lab.rows["ledger"].append((name, tick, choice([None, 0, 0, 7])))
    for table in ("run_windows", "step_events", "readings", "aux_readings"):
        lab.rows[table] += rng.choices(lab.rows[table], k=len(lab.rows[table]) // 10)
        rng.shuffle(lab.rows[table])
    return lab


def _add_fading_cell(lab: LabBuilder) -> None:
    """Add a cell with capacity fade, no resistance or temperature data, and flat or abrupt rests."""
    lab.test(21, "fading")
    lab.window(0, 9000, "c3_a,", test_id=21, rated=None)
    for cycle in range(1, 9):
        lab.event("c3_a", 1000 * cycle, step=1, cycle=cycle, test_id=21)
        lab.read("c3_a", 1000 * cycle + 1, {22: -1.0, 21: 3.0, 24: 1 - cycle / 16})
        for sample in range(5):
            offset = [100, 1e-7][cycle % 2] * sample
            lab.read(
                "c3_a",
                1000 * cycle + 2 + offset,
                {22: 0.0, 21: 3.1 + sample * (cycle % 3) / 8},
            )
