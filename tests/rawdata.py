"""Build small raw register folders (all-text Parquet, export headers) for boundary tests.

Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from carecascade.sources.exports import HOSPITAL_SCHEMA, LINE_LIST_SCHEMA, STUDY_SCHEMA, TALLIES_SCHEMA
from carecascade.sources.register import OPTIONAL_COLUMNS, REGISTER_COLUMNS


def day(base: str, offset: int = 0) -> str:
    """ISO text of ``base`` shifted by ``offset`` days."""
    return (dt.date.fromisoformat(base) + dt.timedelta(days=offset)).isoformat()


def write_register(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write the eight register tables (missing ones empty) plus empty side files; return the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, required in REGISTER_COLUMNS.items():
        cols = required + OPTIONAL_COLUMNS.get(name, [])
        rows = tables.get(name, [])
        data = {c: pa.array([r.get(c) for r in rows], pa.string()) for c in cols}
        pq.write_table(pa.table(data), folder / f"{name}.parquet")
    for name, schema in [("line_list", LINE_LIST_SCHEMA), ("hospital", HOSPITAL_SCHEMA),
                         ("lab_tallies", TALLIES_SCHEMA), ("study", STUDY_SCHEMA)]:
        rows = tables.get(name, [])
        data = {}
        for c, t in schema.items():
            name_out = c.upper() if name == "study" else c
            typ = {"string": pa.string(), "date": pa.timestamp("us"), "double": pa.float64()}[t]
            values = [r.get(name_out) for r in rows]
            if t == "date":
                values = [None if v is None else dt.datetime.fromisoformat(v) for v in values]
            data[name_out] = pa.array(values, typ)
        pq.write_table(pa.table(data), folder / f"{name}.parquet")
    return str(folder)


def patient(pid: str, **fields) -> dict:
    """A raw patient row with sensible defaults."""
    row = {"PATIENT": pid, "FACILITY": "Site A", "GENDER": "2", "BIRTH_DMY": "1980-01-01", "HAART": "1",
           "HAART_DMY": "2015-01-01", "METHOD_INTO_ART": "0", "OUTCOME": "20"}
    row.update(fields)
    return row
