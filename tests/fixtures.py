"""Build tiny source folders from hand-written rows, with the real table schemas.

All people, visits and results here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tests.oracle import TABLES, data_dir

D0 = dt.datetime(2020, 1, 1)


def day(n: int, hour: int = 0) -> dt.datetime:
    """Midnight ``n`` days after 2020-01-01 (plus ``hour`` hours)."""
    return D0 + dt.timedelta(days=n, hours=hour)


def _schema(table: str) -> pa.Schema:
    return pq.read_schema(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))


def write_sources(folder: str, **tables: list[dict]) -> str:
    """Write every source table (empty unless given) to ``folder``; rows get live audit defaults."""
    for t in TABLES:
        schema = _schema(t)
        rows = tables.get(t, [])
        cols = {}
        for f in schema:
            default = None
            if f.name == "voided":
                default = 0
            elif f.name == "date_created":
                default = D0
            elif f.name in ("dead", "retired", "preferred", "locale_preferred"):
                default = 0
            cols[f.name] = [r.get(f.name, default) for r in rows]
        pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{t}.parquet"))
    return folder


class Builder:
    """Accumulates visits and obs with generated ids."""

    def __init__(self):
        self.encounter, self.obs, self.person = [], [], []
        self.locations = [{"location_id": i, "name": f"Site {i}", "uuid": f"site-{i}"} for i in range(1, 10)]
        self._obs_id = 0

    def add_person(self, pid: int, gender: str = "F", birthdate=dt.date(1990, 1, 1), **kw):
        self.person.append({"person_id": pid, "uuid": f"p-{pid}", "gender": gender, "birthdate": birthdate, **kw})

    def visit(self, eid: int, pid: int, when: dt.datetime, etype: int = 2, location: int | None = 1, **kw):
        self.encounter.append({"encounter_id": eid, "patient_id": pid, "encounter_type": etype,
                               "encounter_datetime": when, "location_id": location, "creator": 1, **kw})

    def ob(self, pid: int, eid: int | None, concept: int, when: dt.datetime, **values) -> int:
        self._obs_id += 1
        self.obs.append({"obs_id": self._obs_id, "person_id": pid, "encounter_id": eid, "concept_id": concept,
                         "obs_datetime": when, **values})
        return self._obs_id

    def write(self, folder: str) -> str:
        return write_sources(folder, encounter=self.encounter, obs=self.obs, person=self.person,
                             locations=self.locations)
